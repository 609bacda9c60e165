-- Per organisation: distinct publications, scores and citations.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
links AS (SELECT DISTINCT id, o FROM (SELECT id, unnest(research_orgs) AS o FROM pubs) WHERE o IS NOT NULL),
agg AS (
  SELECT l.o, count(*) AS n, count(p.altmetrics.score) AS ns, CAST(sum(p.altmetrics.score) AS BIGINT) AS ts,
         CAST(sum(coalesce(p.citations_count, 0)) AS BIGINT) AS tc
  FROM links l JOIN pubs p ON p.id = l.id GROUP BY l.o)
SELECT org.id AS org_id, org.name, org.country_code, coalesce(agg.n, 0) AS n_publications,
       coalesce(agg.ns, 0) AS n_scored, agg.ts AS total_score, coalesce(agg.tc, 0) AS total_citations
FROM organisations org LEFT JOIN agg ON agg.o = org.id
