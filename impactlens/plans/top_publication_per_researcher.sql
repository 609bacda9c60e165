-- Highest-scored publication per researcher, ties to the lowest id.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
x AS (SELECT id, altmetrics.score AS score, unnest(authors) AS a FROM pubs WHERE altmetrics.score IS NOT NULL),
pairs AS (
  SELECT DISTINCT struct_extract(a, 'researcher_id') AS researcher_id, id, score
  FROM x WHERE struct_extract(a, 'researcher_id') IS NOT NULL)
SELECT researcher_id, id, score
FROM pairs
QUALIFY row_number() OVER (PARTITION BY researcher_id ORDER BY score DESC, id ASC) = 1
