-- Distinct (patent, matched funding organisation) pairs per organisation.
WITH pp AS (@QUERY:patent_portfolio@),
ml AS (@QUERY:ml_relevance_patents@),
pairs AS (SELECT DISTINCT id, f FROM (SELECT id, unnest(funder_orgs) AS f FROM patents) WHERE f IS NOT NULL)
SELECT o.id AS org_id, o.name, count(*) AS n_patents,
       count(*) FILTER (WHERE ml.contains_ML) AS n_ml,
       count(*) FILTER (WHERE pp.active_2023 = 1) AS n_active_2023
FROM pairs
JOIN organisations o ON o.id = pairs.f
JOIN ml ON ml.id = pairs.id
LEFT JOIN pp ON pp.id = pairs.id
GROUP BY o.id, o.name
