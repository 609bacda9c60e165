-- Feature rows of scored publications, with the raw date string; features computed over all publications.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
pf AS (@QUERY:publication_features@)
SELECT pf.id, pf.alt_score, pf.num_research_orgs, pf.num_patents, pf.num_times_cited, pf.num_researchers, pf.recent_citations, pf.ML_relevance, pf.publication_type, p.date, pf.num_clinical_trials, pf.num_associated_grants, pf.years_active, pf.total_grant_amount, pf.num_active_patents, pf.num_pending_patents, pf.num_org_countries, pf.num_nonprofit_orgs, pf.num_company_orgs, pf.num_education_orgs, pf.num_facility_orgs, pf.num_government_orgs, pf.num_healthcare_orgs, pf.num_archive_orgs, pf.num_other_orgs, pf.num_prev_pubs_by_journal, pf.total_journal_altmetric, pf.journal_impact_score, pf.total_prev_pubs, pf.total_prev_altmetrics, pf.prev_pubs_per_auths, pf.prev_altmetrics_per_auths
FROM pf JOIN pubs p ON p.id = pf.id
WHERE pf.alt_score IS NOT NULL
