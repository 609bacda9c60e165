-- One feature row per publication: own fields plus grant, patent, organisation, journal and author features.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
gr AS (@QUERY:grant_rollup@),
pl AS (@QUERY:patent_link_counts@),
om AS (@QUERY:organisation_mix@),
ji AS (@QUERY:journal_impact@),
au AS (@QUERY:author_track_record@),
ml AS (@QUERY:ml_relevance_publications@)
SELECT p.id,
       p.title.preferred AS pub_title,
       p.journal.title AS journal_title,
       p.publisher.name AS publisher_name,
       struct_extract(p.category_hra, 'values') AS category,
       p.altmetrics.score AS alt_score,
       nullif(coalesce(len(p.funder_countries), 0), 0) AS num_countries_involved,
       coalesce(len(p.research_orgs), 0) AS num_research_orgs,
       coalesce(len(p.patent_ids), 0) AS num_patents,
       coalesce(p.citations_count, 0) AS num_times_cited,
       coalesce(len(p.researcher_ids), 0) AS num_researchers,
       p.metrics.recent_citations AS recent_citations,
       coalesce(ml.ML_relevance, 0.0) AS ML_relevance,
       p.type AS publication_type,
       @PUBLICATION_DATE:p.date@ AS publication_date,
       coalesce(len(p.clinical_trial_ids), 0) AS num_clinical_trials,
       gr.num_associated_grants, gr.years_active, gr.total_grant_amount,
       pl.num_active_patents, pl.num_pending_patents,
       om.num_org_countries, om.num_nonprofit_orgs, om.num_company_orgs, om.num_education_orgs, om.num_facility_orgs, om.num_government_orgs, om.num_healthcare_orgs, om.num_archive_orgs, om.num_other_orgs,
       ji.num_publications AS num_prev_pubs_by_journal,
       ji.total_score AS total_journal_altmetric,
       ji.journal_impact_score,
       au.total_prev_pubs, au.total_prev_altmetrics, au.prev_pubs_per_auths, au.prev_altmetrics_per_auths
FROM pubs p
LEFT JOIN gr ON gr.id = p.id
LEFT JOIN pl ON pl.publication_id = p.id
LEFT JOIN om ON om.id = p.id
LEFT JOIN ji ON ji.id = p.id
LEFT JOIN au ON au.id = p.id
LEFT JOIN ml ON ml.id = p.id
