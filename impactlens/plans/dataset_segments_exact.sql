-- Exact-cut segmentation, one row per eligible dataset and category element.
WITH s AS (@QUERY:dataset_scores_exact@),
x AS (
  SELECT title, relevance, impact, license_severity, unnest(categories) AS cat,
         num_associated_clinical_trials, num_associated_grants, org_countries, dataset_date, segment, repository_url
  FROM s)
SELECT title AS Dataset, relevance AS ML_relevance, impact AS alt_metric_score, license_severity,
       coalesce(cat, 'Not specified') AS category, num_associated_clinical_trials, num_associated_grants,
       org_countries, dataset_date AS publication_date, segment, repository_url
FROM x
