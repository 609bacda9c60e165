-- Rows per (segment, category) of the exact segmentation.
WITH s AS (@QUERY:dataset_segments_exact@)
SELECT segment, category, count(*) AS n_rows, avg(ML_relevance) AS mean_relevance,
       avg(alt_metric_score) AS mean_score, min(license_severity) AS min_severity
FROM s
GROUP BY segment, category
