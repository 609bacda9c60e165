-- Pearson correlation of each model-input feature with the attention score.
WITH rf AS (@QUERY:regression_features@)
  SELECT 'num_research_orgs' AS feature,
         count(*) FILTER (WHERE num_research_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_research_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_research_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_research_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_research_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_research_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_patents' AS feature,
         count(*) FILTER (WHERE num_patents IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_patents IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_patents AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_patents IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_patents AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_patents IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_times_cited' AS feature,
         count(*) FILTER (WHERE num_times_cited IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_times_cited IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_times_cited AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_times_cited IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_times_cited AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_times_cited IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_researchers' AS feature,
         count(*) FILTER (WHERE num_researchers IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_researchers IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_researchers AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_researchers IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_researchers AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_researchers IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'recent_citations' AS feature,
         count(*) FILTER (WHERE recent_citations IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE recent_citations IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(recent_citations AS DOUBLE) END) > 0 AND var_pop(CASE WHEN recent_citations IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(recent_citations AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE recent_citations IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'ML_relevance' AS feature,
         count(*) FILTER (WHERE ML_relevance IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE ML_relevance IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(ML_relevance AS DOUBLE) END) > 0 AND var_pop(CASE WHEN ML_relevance IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(ML_relevance AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE ML_relevance IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_clinical_trials' AS feature,
         count(*) FILTER (WHERE num_clinical_trials IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_clinical_trials IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_clinical_trials AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_clinical_trials IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_clinical_trials AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_clinical_trials IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_associated_grants' AS feature,
         count(*) FILTER (WHERE num_associated_grants IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_associated_grants IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_associated_grants AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_associated_grants IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_associated_grants AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_associated_grants IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'years_active' AS feature,
         count(*) FILTER (WHERE years_active IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE years_active IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(years_active AS DOUBLE) END) > 0 AND var_pop(CASE WHEN years_active IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(years_active AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE years_active IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'total_grant_amount' AS feature,
         count(*) FILTER (WHERE total_grant_amount IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE total_grant_amount IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(total_grant_amount AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_grant_amount IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(total_grant_amount AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE total_grant_amount IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_active_patents' AS feature,
         count(*) FILTER (WHERE num_active_patents IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_active_patents IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_active_patents AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_active_patents IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_active_patents AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_active_patents IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_pending_patents' AS feature,
         count(*) FILTER (WHERE num_pending_patents IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_pending_patents IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_pending_patents AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_pending_patents IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_pending_patents AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_pending_patents IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_org_countries' AS feature,
         count(*) FILTER (WHERE num_org_countries IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_org_countries IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_org_countries AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_org_countries IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_org_countries AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_org_countries IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_nonprofit_orgs' AS feature,
         count(*) FILTER (WHERE num_nonprofit_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_nonprofit_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_nonprofit_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_nonprofit_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_nonprofit_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_nonprofit_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_company_orgs' AS feature,
         count(*) FILTER (WHERE num_company_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_company_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_company_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_company_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_company_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_company_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_education_orgs' AS feature,
         count(*) FILTER (WHERE num_education_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_education_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_education_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_education_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_education_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_education_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_facility_orgs' AS feature,
         count(*) FILTER (WHERE num_facility_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_facility_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_facility_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_facility_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_facility_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_facility_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_government_orgs' AS feature,
         count(*) FILTER (WHERE num_government_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_government_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_government_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_government_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_government_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_government_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_healthcare_orgs' AS feature,
         count(*) FILTER (WHERE num_healthcare_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_healthcare_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_healthcare_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_healthcare_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_healthcare_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_healthcare_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_archive_orgs' AS feature,
         count(*) FILTER (WHERE num_archive_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_archive_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_archive_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_archive_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_archive_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_archive_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_other_orgs' AS feature,
         count(*) FILTER (WHERE num_other_orgs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_other_orgs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_other_orgs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_other_orgs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_other_orgs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_other_orgs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'num_prev_pubs_by_journal' AS feature,
         count(*) FILTER (WHERE num_prev_pubs_by_journal IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE num_prev_pubs_by_journal IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(num_prev_pubs_by_journal AS DOUBLE) END) > 0 AND var_pop(CASE WHEN num_prev_pubs_by_journal IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(num_prev_pubs_by_journal AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE num_prev_pubs_by_journal IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'total_journal_altmetric' AS feature,
         count(*) FILTER (WHERE total_journal_altmetric IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE total_journal_altmetric IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(total_journal_altmetric AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_journal_altmetric IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(total_journal_altmetric AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE total_journal_altmetric IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'journal_impact_score' AS feature,
         count(*) FILTER (WHERE journal_impact_score IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE journal_impact_score IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(journal_impact_score AS DOUBLE) END) > 0 AND var_pop(CASE WHEN journal_impact_score IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(journal_impact_score AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE journal_impact_score IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'total_prev_pubs' AS feature,
         count(*) FILTER (WHERE total_prev_pubs IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE total_prev_pubs IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(total_prev_pubs AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_prev_pubs IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(total_prev_pubs AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE total_prev_pubs IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'total_prev_altmetrics' AS feature,
         count(*) FILTER (WHERE total_prev_altmetrics IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE total_prev_altmetrics IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(total_prev_altmetrics AS DOUBLE) END) > 0 AND var_pop(CASE WHEN total_prev_altmetrics IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(total_prev_altmetrics AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE total_prev_altmetrics IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'prev_pubs_per_auths' AS feature,
         count(*) FILTER (WHERE prev_pubs_per_auths IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE prev_pubs_per_auths IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(prev_pubs_per_auths AS DOUBLE) END) > 0 AND var_pop(CASE WHEN prev_pubs_per_auths IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(prev_pubs_per_auths AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE prev_pubs_per_auths IS NULL) AS n_null
  FROM rf
UNION ALL
  SELECT 'prev_altmetrics_per_auths' AS feature,
         count(*) FILTER (WHERE prev_altmetrics_per_auths IS NOT NULL AND alt_score IS NOT NULL) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE prev_altmetrics_per_auths IS NOT NULL AND alt_score IS NOT NULL) >= 2
                   AND var_pop(CASE WHEN alt_score IS NOT NULL THEN CAST(prev_altmetrics_per_auths AS DOUBLE) END) > 0 AND var_pop(CASE WHEN prev_altmetrics_per_auths IS NOT NULL THEN CAST(alt_score AS DOUBLE) END) > 0
              THEN corr(CAST(alt_score AS DOUBLE), CAST(prev_altmetrics_per_auths AS DOUBLE)) END AS pearson,
         count(*) FILTER (WHERE prev_altmetrics_per_auths IS NULL) AS n_null
  FROM rf
