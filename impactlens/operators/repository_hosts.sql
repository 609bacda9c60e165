-- Datasets per lower-cased repository host, with open and unrecognised licences.
WITH r AS (
  SELECT CASE WHEN strpos(repository_url, '://') > 0
              THEN lower(regexp_extract(repository_url, '://([^/:?#]*)', 1)) END AS host,
         @LICENCE_RANK:license.name@ AS sev
  FROM datasets)
SELECT host, count(*) AS n_datasets,
       count(*) FILTER (WHERE sev IN (1, 2)) AS n_open,
       count(*) FILTER (WHERE sev = 8) AS n_unrecognised
FROM r
GROUP BY host
