-- Per grant: distinct supported publications and their scores.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
links AS (SELECT DISTINCT id, g FROM (SELECT id, unnest(supporting_grant_ids) AS g FROM pubs) WHERE g IS NOT NULL),
agg AS (
  SELECT l.g, count(*) AS n, count(p.altmetrics.score) AS ns, CAST(sum(p.altmetrics.score) AS BIGINT) AS ts
  FROM links l JOIN pubs p ON p.id = l.id GROUP BY l.g)
SELECT gr.id AS grant_id, coalesce(agg.n, 0) AS n_publications, coalesce(agg.ns, 0) AS n_scored,
       agg.ts AS total_score, gr.funding_eur
FROM grants gr LEFT JOIN agg ON agg.g = gr.id
