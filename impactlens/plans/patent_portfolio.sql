-- Patents with both dates and a classification letter, with names, length, ML content and in-force flags.
WITH maj AS (@QUERY:patent_majority_section@),
ml AS (@QUERY:ml_relevance_patents@),
b AS (
  SELECT *, @LENIENT_DATE:granted_date@ AS g, @LENIENT_DATE:expiration_date@ AS e,
         list_filter(inventor_names, lambda x: x IS NOT NULL) AS inv,
         list_filter(list_transform(current_assignee, lambda x: struct_extract(x, 'name')), lambda x: x IS NOT NULL) AS asg
  FROM patents)
SELECT b.id, b.legal_status, b.title,
       CASE WHEN len(b.inv) > 0 THEN array_to_string(b.inv, ', ') END AS inventors,
       CASE WHEN len(b.asg) > 0 THEN array_to_string(b.asg, ', ') END AS current_assignees,
       coalesce(len(b.funder_orgs), 0) AS num_funder_orgs,
       b.granted_date,
       b.e AS expiration_date,
       CAST(year(b.e) - year(b.g) AS BIGINT) AS patent_length_years,
       ml.ML_score, ml.contains_ML,
       @JURISDICTION:b.jurisdiction@ AS jurisdiction,
       maj.section_name AS patent_type,
       b.claims_amount AS num_patent_claims,
       CAST(CASE WHEN b.g <= DATE '2023-12-31' AND b.e > DATE '2023-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2023,
       CAST(CASE WHEN b.g <= DATE '2024-12-31' AND b.e > DATE '2024-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2024,
       CAST(CASE WHEN b.g <= DATE '2025-12-31' AND b.e > DATE '2025-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2025,
       CAST(CASE WHEN b.g <= DATE '2026-12-31' AND b.e > DATE '2026-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2026,
       CAST(CASE WHEN b.g <= DATE '2027-12-31' AND b.e > DATE '2027-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2027,
       CAST(CASE WHEN b.g <= DATE '2028-12-31' AND b.e > DATE '2028-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2028,
       CAST(CASE WHEN b.g <= DATE '2029-12-31' AND b.e > DATE '2029-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2029,
       CAST(CASE WHEN b.g <= DATE '2030-12-31' AND b.e > DATE '2030-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2030,
       CAST(CASE WHEN b.g <= DATE '2031-12-31' AND b.e > DATE '2031-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2031,
       CAST(CASE WHEN b.g <= DATE '2032-12-31' AND b.e > DATE '2032-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2032,
       CAST(CASE WHEN b.g <= DATE '2033-12-31' AND b.e > DATE '2033-12-31' THEN 1 ELSE 0 END AS BIGINT) AS active_2033
FROM b
JOIN maj ON maj.id = b.id
JOIN ml ON ml.id = b.id
WHERE b.granted_date IS NOT NULL AND b.expiration_date IS NOT NULL
