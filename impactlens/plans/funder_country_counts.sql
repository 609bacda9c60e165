-- Per funder country: funded publications, internationally funded ones, mean score.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
x AS (SELECT altmetrics.score AS s, list_distinct(list_filter(funder_countries, lambda c: c IS NOT NULL)) AS cs FROM pubs),
y AS (SELECT s, len(cs) AS n, unnest(cs) AS country FROM x)
SELECT country, count(*) AS n_publications, count(*) FILTER (WHERE n >= 2) AS n_international, avg(s) AS mean_score
FROM y
GROUP BY country
