-- Datasets per named publication id, best licence rank, and the publication's score.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
agg AS (
  SELECT associated_publication_id AS publication_id, count(*) AS n_datasets,
         CAST(min(@LICENCE_RANK:license.name@) AS BIGINT) AS best_severity
  FROM datasets WHERE associated_publication_id IS NOT NULL
  GROUP BY associated_publication_id)
SELECT a.publication_id, a.n_datasets, a.best_severity,
       p.id IS NOT NULL AS publication_found, p.altmetrics.score AS score
FROM agg a LEFT JOIN pubs p ON p.id = a.publication_id
