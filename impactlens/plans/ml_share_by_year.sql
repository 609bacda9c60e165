-- Per publication year: publications, ML publications, share and mean ML relevance.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
ml AS (@QUERY:ml_relevance_publications@)
SELECT CAST(year(@PUBLICATION_DATE:p.date@) AS INTEGER) AS year, count(*) AS n_publications,
       count(ml.id) AS n_ml, count(ml.id) / count(*) AS ml_share, avg(ml.ML_relevance) AS mean_ml_relevance
FROM pubs p LEFT JOIN ml ON ml.id = p.id
GROUP BY 1
