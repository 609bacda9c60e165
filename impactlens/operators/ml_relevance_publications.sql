-- Mean relevance of each publication's ML-vocabulary concepts; repeated rows once.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
occ AS (SELECT id, unnest(concepts) AS c FROM pubs)
SELECT id, avg(c.relevance) AS ML_relevance
FROM occ
WHERE c.concept IN (@ML_TERMS@)
GROUP BY id
