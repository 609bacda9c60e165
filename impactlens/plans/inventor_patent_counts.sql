-- Distinct (patent, inventor) pairs per name, ML ones, and distinct assignees across them.
WITH ml AS (@QUERY:ml_relevance_patents@),
inv AS (
  SELECT DISTINCT id, n AS inventor
  FROM (SELECT id, unnest(inventor_names) AS n FROM patents) WHERE n IS NOT NULL),
asg AS (
  SELECT DISTINCT id, struct_extract(a, 'name') AS assignee
  FROM (SELECT id, unnest(current_assignee) AS a FROM patents)
  WHERE struct_extract(a, 'name') IS NOT NULL),
cnt AS (
  SELECT inv.inventor, count(*) AS n_patents, count(*) FILTER (WHERE ml.contains_ML) AS n_ml
  FROM inv JOIN ml ON ml.id = inv.id GROUP BY inv.inventor),
na AS (
  SELECT inv.inventor, count(DISTINCT asg.assignee) AS n_assignees
  FROM inv JOIN asg ON asg.id = inv.id GROUP BY inv.inventor)
SELECT cnt.inventor, cnt.n_patents, cnt.n_ml, coalesce(na.n_assignees, 0) AS n_assignees
FROM cnt LEFT JOIN na ON na.inventor = cnt.inventor
