-- Datasets worth adopting per repository host, in the order to incorporate them.
WITH s AS (@QUERY:dataset_scores_exact@),
h AS (
  SELECT *, CASE WHEN instr(repository_url, '://') > 0
                 THEN lower(regexp_extract(repository_url, '://([^/:?#]*)', 1)) END AS host
  FROM s WHERE segment IN ('Gold star', 'Silver star'))
SELECT host,
       row_number() OVER (PARTITION BY host
                          ORDER BY segment = 'Silver star', round(relevance, 6) DESC, impact DESC, id) AS position,
       id, title, segment, relevance AS ML_relevance, impact AS alt_metric_score,
       CAST(license_severity AS BIGINT) AS license_severity, repository_url
FROM h
