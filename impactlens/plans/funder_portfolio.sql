-- Per funding organisation named by grants: grants, funding, supported publications and datasets.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
g AS (SELECT * FROM grants WHERE funder_org_id IS NOT NULL),
per AS (SELECT funder_org_id, count(*) AS n_grants, sum(funding_eur) AS total_funding FROM g GROUP BY 1),
pl AS (
  SELECT g.funder_org_id, count(DISTINCT x.id) AS n
  FROM (SELECT id, unnest(supporting_grant_ids) AS gid FROM pubs) x JOIN g ON g.id = x.gid GROUP BY 1),
dl AS (
  SELECT g.funder_org_id, count(DISTINCT x.id) AS n
  FROM (SELECT id, unnest(associated_grant_ids) AS gid FROM datasets) x JOIN g ON g.id = x.gid GROUP BY 1)
SELECT per.funder_org_id, o.name, per.n_grants, per.total_funding,
       coalesce(pl.n, 0) AS n_publications, coalesce(dl.n, 0) AS n_datasets
FROM per
LEFT JOIN organisations o ON o.id = per.funder_org_id
LEFT JOIN pl ON pl.funder_org_id = per.funder_org_id
LEFT JOIN dl ON dl.funder_org_id = per.funder_org_id
