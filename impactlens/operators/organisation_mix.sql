-- Organisation-country count and (matched organisation, type) pairs per type.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
links AS (
  SELECT id, coalesce(len(research_org_countries), 0) AS n_countries, unnest(research_orgs) AS org_id
  FROM pubs),
pairs AS (
  SELECT l.id, l.n_countries, unnest(o.types) AS t
  FROM links l JOIN organisations o ON o.id = l.org_id)
SELECT id,
       max(n_countries) AS num_org_countries,
       count(*) FILTER (WHERE t = 'Nonprofit') AS num_nonprofit_orgs,
       count(*) FILTER (WHERE t = 'Company') AS num_company_orgs,
       count(*) FILTER (WHERE t = 'Education') AS num_education_orgs,
       count(*) FILTER (WHERE t = 'Facility') AS num_facility_orgs,
       count(*) FILTER (WHERE t = 'Government') AS num_government_orgs,
       count(*) FILTER (WHERE t = 'Healthcare') AS num_healthcare_orgs,
       count(*) FILTER (WHERE t = 'Archive') AS num_archive_orgs,
       count(*) FILTER (WHERE t = 'Other') AS num_other_orgs
FROM pairs
GROUP BY id
