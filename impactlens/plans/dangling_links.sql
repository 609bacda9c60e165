-- Referenced ids matching no target row, per link type.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1)
  SELECT 'publication_grant' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, unnest(supporting_grant_ids) AS ref FROM pubs) l LEFT JOIN grants t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'publication_org' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, unnest(research_orgs) AS ref FROM pubs) l LEFT JOIN organisations t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'publication_patent' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, unnest(patent_ids) AS ref FROM pubs) l LEFT JOIN patents t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'patent_publication' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, unnest(publication_ids) AS ref FROM patents) l LEFT JOIN pubs t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'patent_funder' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, unnest(funder_orgs) AS ref FROM patents) l LEFT JOIN organisations t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'dataset_publication' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, associated_publication_id AS ref FROM datasets) l LEFT JOIN pubs t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'dataset_grant' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, unnest(associated_grant_ids) AS ref FROM datasets) l LEFT JOIN grants t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
UNION ALL
  SELECT 'grant_funder' AS link_type, count(*) AS n_links,
         count(*) FILTER (WHERE t.id IS NULL) AS n_dangling,
         count(DISTINCT src) FILTER (WHERE t.id IS NULL) AS n_sources_affected
  FROM (SELECT id AS src, funder_org_id AS ref FROM grants) l LEFT JOIN organisations t ON t.id = l.ref
  WHERE l.ref IS NOT NULL
