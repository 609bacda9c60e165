-- Patents per (raw legal status, office group).
SELECT legal_status, @JURISDICTION:jurisdiction@ AS jurisdiction, @STATUS_GROUP:legal_status@ AS status_group,
       count(*) AS n_patents, CAST(sum(claims_amount) AS BIGINT) AS total_claims
FROM patents
GROUP BY ALL
