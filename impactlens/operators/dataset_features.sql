-- Eligible datasets (licence named, publication found and scored) with their features.
SELECT id, title, relevance, impact, license_severity, num_associated_clinical_trials,
       num_associated_grants, org_countries, dataset_date, repository_url
FROM (@QUERY:dataset_eligible@)
