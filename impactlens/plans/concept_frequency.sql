-- Per exact concept term: occurrences, publications, mean relevance, vocabulary membership.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
x AS (SELECT id, unnest(concepts) AS c FROM pubs)
SELECT c.concept AS concept, count(*) AS n_occurrences, count(DISTINCT id) AS n_publications,
       avg(c.relevance) AS mean_relevance, c.concept IN (@ML_TERMS@) AS in_vocabulary
FROM x
WHERE c.concept IS NOT NULL
GROUP BY c.concept
