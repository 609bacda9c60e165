-- Per health research area element (NULL as Not specified): pairs, scores and citations.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
x AS (
  SELECT unnest(struct_extract(category_hra, 'values')) AS cat, altmetrics.score AS s,
         coalesce(citations_count, 0) AS c
  FROM pubs)
SELECT coalesce(cat, 'Not specified') AS category, count(*) AS n_publications, count(s) AS n_scored,
       avg(s) AS mean_score, avg(c) AS mean_citations
FROM x
GROUP BY 1
