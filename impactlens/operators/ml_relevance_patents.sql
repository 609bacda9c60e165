-- ML score (0 without ML concepts) and ML flag for every patent.
WITH occ AS (SELECT id, unnest(concepts) AS c FROM patents),
ml AS (SELECT id, avg(c.relevance) AS rel FROM occ WHERE c.concept IN (@ML_TERMS@) GROUP BY id)
SELECT p.id, coalesce(ml.rel, 0.0) AS ML_score, ml.rel IS NOT NULL AS contains_ML
FROM patents p LEFT JOIN ml ON ml.id = p.id
