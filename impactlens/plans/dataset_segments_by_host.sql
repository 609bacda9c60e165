-- Scored datasets per (lower-cased repository host, segment) of the exact segmentation, each dataset once.
WITH s AS (@QUERY:dataset_scores_exact@)
SELECT CASE WHEN strpos(repository_url, '://') > 0
            THEN lower(regexp_extract(repository_url, '://([^/:?#]*)', 1)) END AS host,
       segment, count(*) AS n_datasets, avg(relevance) AS mean_relevance,
       avg(impact) AS mean_score, min(license_severity) AS min_severity
FROM s
GROUP BY 1, 2
