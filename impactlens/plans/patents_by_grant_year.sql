-- All patents per (grant year, subject type).
WITH ml AS (@QUERY:ml_relevance_patents@),
maj AS (@QUERY:patent_majority_section@)
SELECT CAST(year(@LENIENT_DATE:p.granted_date@) AS INTEGER) AS grant_year, maj.section_name AS patent_type,
       count(*) AS n_patents, count(*) FILTER (WHERE ml.contains_ML) AS n_ml, avg(p.claims_amount) AS mean_claims
FROM patents p JOIN ml ON ml.id = p.id LEFT JOIN maj ON maj.id = p.id
GROUP BY ALL
