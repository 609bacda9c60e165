-- Licence rank (first matching pattern over the upper-cased, de-hyphenated name) and accessibility.
WITH r AS (
  SELECT id, license.name AS license_name, CAST(@LICENCE_RANK:license.name@ AS BIGINT) AS sev FROM datasets)
SELECT id, license_name, sev AS license_severity, CAST(@ACCESSIBILITY:sev@ AS BIGINT) AS accessibility
FROM r
