-- Per year: ML publications, ML patents granted and ML datasets.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
mlp AS (@QUERY:ml_relevance_publications@),
mld AS (@QUERY:ml_relevance_datasets@),
mlt AS (@QUERY:ml_relevance_patents@),
y AS (
  SELECT CAST(year(@PUBLICATION_DATE:p.date@) AS INTEGER) AS year, 1 AS a, 0 AS b, 0 AS c
  FROM pubs p JOIN mlp ON mlp.id = p.id
  UNION ALL
  SELECT CAST(year(@LENIENT_DATE:t.granted_date@) AS INTEGER), 0, 1, 0
  FROM patents t JOIN mlt ON mlt.id = t.id WHERE mlt.contains_ML
  UNION ALL
  SELECT CAST(year(@LENIENT_DATE:d.date@) AS INTEGER), 0, 0, 1
  FROM datasets d JOIN mld ON mld.id = d.id)
SELECT year, CAST(sum(a) AS BIGINT) AS n_ml_publications, CAST(sum(b) AS BIGINT) AS n_ml_patents,
       CAST(sum(c) AS BIGINT) AS n_ml_datasets
FROM y
WHERE year IS NOT NULL
GROUP BY year
