-- Distinct (patent, assignee name) pairs per name.
WITH ml AS (@QUERY:ml_relevance_patents@),
pairs AS (
  SELECT DISTINCT id, struct_extract(a, 'name') AS assignee
  FROM (SELECT id, unnest(current_assignee) AS a FROM patents)
  WHERE struct_extract(a, 'name') IS NOT NULL)
SELECT pr.assignee, count(*) AS n_patents,
       count(*) FILTER (WHERE ml.contains_ML) AS n_ml,
       count(DISTINCT p.jurisdiction) AS n_jurisdictions,
       min(@LENIENT_DATE:p.granted_date@) AS first_grant
FROM pairs pr JOIN patents p ON p.id = pr.id JOIN ml ON ml.id = pr.id
GROUP BY pr.assignee
