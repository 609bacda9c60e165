-- Mean relevance of each dataset's ML-vocabulary concepts (unscaled).
WITH occ AS (SELECT id, unnest(concepts) AS c FROM datasets)
SELECT id, avg(c.relevance) AS ML_relevance
FROM occ
WHERE c.concept IN (@ML_TERMS@)
GROUP BY id
