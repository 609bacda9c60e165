-- Portfolio rows per (office group, subject type).
WITH pp AS (@QUERY:patent_portfolio@)
SELECT jurisdiction, patent_type, count(*) AS n_patents,
       count(*) FILTER (WHERE contains_ML) AS n_ml,
       avg(ML_score) FILTER (WHERE contains_ML) AS mean_ml_score,
       avg(patent_length_years) AS mean_length_years,
       CAST(sum(active_2023) AS BIGINT) AS n_in_force_2023
FROM pp
GROUP BY jurisdiction, patent_type
