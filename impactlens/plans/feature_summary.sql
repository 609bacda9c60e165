-- Count, NULLs, mean, sample spread and range of every numeric model-input column.
WITH rf AS (@QUERY:regression_features@)
  SELECT 'alt_score' AS feature, count(alt_score) AS n, count(*) FILTER (WHERE alt_score IS NULL) AS n_null,
         avg(CAST(alt_score AS DOUBLE)) AS mean,
         CASE WHEN count(alt_score) >= 2 THEN stddev_samp(CAST(alt_score AS DOUBLE)) END AS stddev,
         CAST(min(alt_score) AS DOUBLE) AS min, CAST(max(alt_score) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_research_orgs' AS feature, count(num_research_orgs) AS n, count(*) FILTER (WHERE num_research_orgs IS NULL) AS n_null,
         avg(CAST(num_research_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_research_orgs) >= 2 THEN stddev_samp(CAST(num_research_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_research_orgs) AS DOUBLE) AS min, CAST(max(num_research_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_patents' AS feature, count(num_patents) AS n, count(*) FILTER (WHERE num_patents IS NULL) AS n_null,
         avg(CAST(num_patents AS DOUBLE)) AS mean,
         CASE WHEN count(num_patents) >= 2 THEN stddev_samp(CAST(num_patents AS DOUBLE)) END AS stddev,
         CAST(min(num_patents) AS DOUBLE) AS min, CAST(max(num_patents) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_times_cited' AS feature, count(num_times_cited) AS n, count(*) FILTER (WHERE num_times_cited IS NULL) AS n_null,
         avg(CAST(num_times_cited AS DOUBLE)) AS mean,
         CASE WHEN count(num_times_cited) >= 2 THEN stddev_samp(CAST(num_times_cited AS DOUBLE)) END AS stddev,
         CAST(min(num_times_cited) AS DOUBLE) AS min, CAST(max(num_times_cited) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_researchers' AS feature, count(num_researchers) AS n, count(*) FILTER (WHERE num_researchers IS NULL) AS n_null,
         avg(CAST(num_researchers AS DOUBLE)) AS mean,
         CASE WHEN count(num_researchers) >= 2 THEN stddev_samp(CAST(num_researchers AS DOUBLE)) END AS stddev,
         CAST(min(num_researchers) AS DOUBLE) AS min, CAST(max(num_researchers) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'recent_citations' AS feature, count(recent_citations) AS n, count(*) FILTER (WHERE recent_citations IS NULL) AS n_null,
         avg(CAST(recent_citations AS DOUBLE)) AS mean,
         CASE WHEN count(recent_citations) >= 2 THEN stddev_samp(CAST(recent_citations AS DOUBLE)) END AS stddev,
         CAST(min(recent_citations) AS DOUBLE) AS min, CAST(max(recent_citations) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'ML_relevance' AS feature, count(ML_relevance) AS n, count(*) FILTER (WHERE ML_relevance IS NULL) AS n_null,
         avg(CAST(ML_relevance AS DOUBLE)) AS mean,
         CASE WHEN count(ML_relevance) >= 2 THEN stddev_samp(CAST(ML_relevance AS DOUBLE)) END AS stddev,
         CAST(min(ML_relevance) AS DOUBLE) AS min, CAST(max(ML_relevance) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_clinical_trials' AS feature, count(num_clinical_trials) AS n, count(*) FILTER (WHERE num_clinical_trials IS NULL) AS n_null,
         avg(CAST(num_clinical_trials AS DOUBLE)) AS mean,
         CASE WHEN count(num_clinical_trials) >= 2 THEN stddev_samp(CAST(num_clinical_trials AS DOUBLE)) END AS stddev,
         CAST(min(num_clinical_trials) AS DOUBLE) AS min, CAST(max(num_clinical_trials) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_associated_grants' AS feature, count(num_associated_grants) AS n, count(*) FILTER (WHERE num_associated_grants IS NULL) AS n_null,
         avg(CAST(num_associated_grants AS DOUBLE)) AS mean,
         CASE WHEN count(num_associated_grants) >= 2 THEN stddev_samp(CAST(num_associated_grants AS DOUBLE)) END AS stddev,
         CAST(min(num_associated_grants) AS DOUBLE) AS min, CAST(max(num_associated_grants) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'years_active' AS feature, count(years_active) AS n, count(*) FILTER (WHERE years_active IS NULL) AS n_null,
         avg(CAST(years_active AS DOUBLE)) AS mean,
         CASE WHEN count(years_active) >= 2 THEN stddev_samp(CAST(years_active AS DOUBLE)) END AS stddev,
         CAST(min(years_active) AS DOUBLE) AS min, CAST(max(years_active) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'total_grant_amount' AS feature, count(total_grant_amount) AS n, count(*) FILTER (WHERE total_grant_amount IS NULL) AS n_null,
         avg(CAST(total_grant_amount AS DOUBLE)) AS mean,
         CASE WHEN count(total_grant_amount) >= 2 THEN stddev_samp(CAST(total_grant_amount AS DOUBLE)) END AS stddev,
         CAST(min(total_grant_amount) AS DOUBLE) AS min, CAST(max(total_grant_amount) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_active_patents' AS feature, count(num_active_patents) AS n, count(*) FILTER (WHERE num_active_patents IS NULL) AS n_null,
         avg(CAST(num_active_patents AS DOUBLE)) AS mean,
         CASE WHEN count(num_active_patents) >= 2 THEN stddev_samp(CAST(num_active_patents AS DOUBLE)) END AS stddev,
         CAST(min(num_active_patents) AS DOUBLE) AS min, CAST(max(num_active_patents) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_pending_patents' AS feature, count(num_pending_patents) AS n, count(*) FILTER (WHERE num_pending_patents IS NULL) AS n_null,
         avg(CAST(num_pending_patents AS DOUBLE)) AS mean,
         CASE WHEN count(num_pending_patents) >= 2 THEN stddev_samp(CAST(num_pending_patents AS DOUBLE)) END AS stddev,
         CAST(min(num_pending_patents) AS DOUBLE) AS min, CAST(max(num_pending_patents) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_org_countries' AS feature, count(num_org_countries) AS n, count(*) FILTER (WHERE num_org_countries IS NULL) AS n_null,
         avg(CAST(num_org_countries AS DOUBLE)) AS mean,
         CASE WHEN count(num_org_countries) >= 2 THEN stddev_samp(CAST(num_org_countries AS DOUBLE)) END AS stddev,
         CAST(min(num_org_countries) AS DOUBLE) AS min, CAST(max(num_org_countries) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_nonprofit_orgs' AS feature, count(num_nonprofit_orgs) AS n, count(*) FILTER (WHERE num_nonprofit_orgs IS NULL) AS n_null,
         avg(CAST(num_nonprofit_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_nonprofit_orgs) >= 2 THEN stddev_samp(CAST(num_nonprofit_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_nonprofit_orgs) AS DOUBLE) AS min, CAST(max(num_nonprofit_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_company_orgs' AS feature, count(num_company_orgs) AS n, count(*) FILTER (WHERE num_company_orgs IS NULL) AS n_null,
         avg(CAST(num_company_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_company_orgs) >= 2 THEN stddev_samp(CAST(num_company_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_company_orgs) AS DOUBLE) AS min, CAST(max(num_company_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_education_orgs' AS feature, count(num_education_orgs) AS n, count(*) FILTER (WHERE num_education_orgs IS NULL) AS n_null,
         avg(CAST(num_education_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_education_orgs) >= 2 THEN stddev_samp(CAST(num_education_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_education_orgs) AS DOUBLE) AS min, CAST(max(num_education_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_facility_orgs' AS feature, count(num_facility_orgs) AS n, count(*) FILTER (WHERE num_facility_orgs IS NULL) AS n_null,
         avg(CAST(num_facility_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_facility_orgs) >= 2 THEN stddev_samp(CAST(num_facility_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_facility_orgs) AS DOUBLE) AS min, CAST(max(num_facility_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_government_orgs' AS feature, count(num_government_orgs) AS n, count(*) FILTER (WHERE num_government_orgs IS NULL) AS n_null,
         avg(CAST(num_government_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_government_orgs) >= 2 THEN stddev_samp(CAST(num_government_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_government_orgs) AS DOUBLE) AS min, CAST(max(num_government_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_healthcare_orgs' AS feature, count(num_healthcare_orgs) AS n, count(*) FILTER (WHERE num_healthcare_orgs IS NULL) AS n_null,
         avg(CAST(num_healthcare_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_healthcare_orgs) >= 2 THEN stddev_samp(CAST(num_healthcare_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_healthcare_orgs) AS DOUBLE) AS min, CAST(max(num_healthcare_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_archive_orgs' AS feature, count(num_archive_orgs) AS n, count(*) FILTER (WHERE num_archive_orgs IS NULL) AS n_null,
         avg(CAST(num_archive_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_archive_orgs) >= 2 THEN stddev_samp(CAST(num_archive_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_archive_orgs) AS DOUBLE) AS min, CAST(max(num_archive_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_other_orgs' AS feature, count(num_other_orgs) AS n, count(*) FILTER (WHERE num_other_orgs IS NULL) AS n_null,
         avg(CAST(num_other_orgs AS DOUBLE)) AS mean,
         CASE WHEN count(num_other_orgs) >= 2 THEN stddev_samp(CAST(num_other_orgs AS DOUBLE)) END AS stddev,
         CAST(min(num_other_orgs) AS DOUBLE) AS min, CAST(max(num_other_orgs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'num_prev_pubs_by_journal' AS feature, count(num_prev_pubs_by_journal) AS n, count(*) FILTER (WHERE num_prev_pubs_by_journal IS NULL) AS n_null,
         avg(CAST(num_prev_pubs_by_journal AS DOUBLE)) AS mean,
         CASE WHEN count(num_prev_pubs_by_journal) >= 2 THEN stddev_samp(CAST(num_prev_pubs_by_journal AS DOUBLE)) END AS stddev,
         CAST(min(num_prev_pubs_by_journal) AS DOUBLE) AS min, CAST(max(num_prev_pubs_by_journal) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'total_journal_altmetric' AS feature, count(total_journal_altmetric) AS n, count(*) FILTER (WHERE total_journal_altmetric IS NULL) AS n_null,
         avg(CAST(total_journal_altmetric AS DOUBLE)) AS mean,
         CASE WHEN count(total_journal_altmetric) >= 2 THEN stddev_samp(CAST(total_journal_altmetric AS DOUBLE)) END AS stddev,
         CAST(min(total_journal_altmetric) AS DOUBLE) AS min, CAST(max(total_journal_altmetric) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'journal_impact_score' AS feature, count(journal_impact_score) AS n, count(*) FILTER (WHERE journal_impact_score IS NULL) AS n_null,
         avg(CAST(journal_impact_score AS DOUBLE)) AS mean,
         CASE WHEN count(journal_impact_score) >= 2 THEN stddev_samp(CAST(journal_impact_score AS DOUBLE)) END AS stddev,
         CAST(min(journal_impact_score) AS DOUBLE) AS min, CAST(max(journal_impact_score) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'total_prev_pubs' AS feature, count(total_prev_pubs) AS n, count(*) FILTER (WHERE total_prev_pubs IS NULL) AS n_null,
         avg(CAST(total_prev_pubs AS DOUBLE)) AS mean,
         CASE WHEN count(total_prev_pubs) >= 2 THEN stddev_samp(CAST(total_prev_pubs AS DOUBLE)) END AS stddev,
         CAST(min(total_prev_pubs) AS DOUBLE) AS min, CAST(max(total_prev_pubs) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'total_prev_altmetrics' AS feature, count(total_prev_altmetrics) AS n, count(*) FILTER (WHERE total_prev_altmetrics IS NULL) AS n_null,
         avg(CAST(total_prev_altmetrics AS DOUBLE)) AS mean,
         CASE WHEN count(total_prev_altmetrics) >= 2 THEN stddev_samp(CAST(total_prev_altmetrics AS DOUBLE)) END AS stddev,
         CAST(min(total_prev_altmetrics) AS DOUBLE) AS min, CAST(max(total_prev_altmetrics) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'prev_pubs_per_auths' AS feature, count(prev_pubs_per_auths) AS n, count(*) FILTER (WHERE prev_pubs_per_auths IS NULL) AS n_null,
         avg(CAST(prev_pubs_per_auths AS DOUBLE)) AS mean,
         CASE WHEN count(prev_pubs_per_auths) >= 2 THEN stddev_samp(CAST(prev_pubs_per_auths AS DOUBLE)) END AS stddev,
         CAST(min(prev_pubs_per_auths) AS DOUBLE) AS min, CAST(max(prev_pubs_per_auths) AS DOUBLE) AS max
  FROM rf
UNION ALL
  SELECT 'prev_altmetrics_per_auths' AS feature, count(prev_altmetrics_per_auths) AS n, count(*) FILTER (WHERE prev_altmetrics_per_auths IS NULL) AS n_null,
         avg(CAST(prev_altmetrics_per_auths AS DOUBLE)) AS mean,
         CASE WHEN count(prev_altmetrics_per_auths) >= 2 THEN stddev_samp(CAST(prev_altmetrics_per_auths AS DOUBLE)) END AS stddev,
         CAST(min(prev_altmetrics_per_auths) AS DOUBLE) AS min, CAST(max(prev_altmetrics_per_auths) AS DOUBLE) AS max
  FROM rf
