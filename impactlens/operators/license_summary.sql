-- Datasets per licence text as deposited, with its rank.
WITH r AS (
  SELECT license.name AS license_name, CAST(@LICENCE_RANK:license.name@ AS BIGINT) AS sev,
         associated_publication_id AS pub
  FROM datasets)
SELECT license_name, sev AS license_severity, CAST(@ACCESSIBILITY:sev@ AS BIGINT) AS accessibility,
       count(*) AS n_datasets, count(pub) AS n_with_publication
FROM r
GROUP BY license_name, sev
