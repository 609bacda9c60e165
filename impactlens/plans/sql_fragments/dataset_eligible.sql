WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
occ AS (SELECT id, unnest(concepts) AS c FROM datasets),
ml AS (SELECT id, avg(c.relevance) AS rel FROM occ WHERE c.concept IN (@ML_TERMS@) GROUP BY id)
SELECT d.id, d.title,
       coalesce(ml.rel * 100, 0.0) AS relevance,
       p.altmetrics.score AS impact,
       CAST(@LICENCE_RANK:d.license.name@ AS BIGINT) AS license_severity,
       coalesce(len(p.clinical_trial_ids), 0) AS num_associated_clinical_trials,
       coalesce(len(d.associated_grant_ids), 0) AS num_associated_grants,
       coalesce(len(d.research_org_countries), 0) AS org_countries,
       @LENIENT_DATE:d.date@ AS dataset_date,
       d.repository_url,
       p.id AS publication_id,
       struct_extract(p.category_hra, 'values') AS categories
FROM datasets d
JOIN pubs p ON p.id = d.associated_publication_id
LEFT JOIN ml ON ml.id = d.id
WHERE d.license.name IS NOT NULL AND p.altmetrics.score IS NOT NULL
