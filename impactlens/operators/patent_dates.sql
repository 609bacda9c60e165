-- Trimmed grant and expiry dates (day, month or year precision) and calendar-year length.
WITH d AS (
  SELECT id, @LENIENT_DATE:granted_date@ AS granted, @LENIENT_DATE:expiration_date@ AS expires
  FROM patents)
SELECT id, granted, expires, CAST(year(expires) - year(granted) AS BIGINT) AS length_years
FROM d
