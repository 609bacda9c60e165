-- Per date column: exact full dates, months, years, NULLs and the rest.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
v AS (
  SELECT 'publications.date' AS date_column, date AS s FROM pubs
  UNION ALL SELECT 'patents.granted_date', granted_date FROM patents
  UNION ALL SELECT 'patents.expiration_date', expiration_date FROM patents
  UNION ALL SELECT 'datasets.date', date FROM datasets),
f AS (
  SELECT date_column,
         CASE WHEN s IS NULL THEN 'null'
              WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(s, '%Y-%m-%d') IS NOT NULL THEN 'day'
              WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') AND try_strptime(s || '-01', '%Y-%m-%d') IS NOT NULL THEN 'month'
              WHEN regexp_full_match(s, '[0-9]{4}') THEN 'year'
              ELSE 'malformed' END AS form
  FROM v)
SELECT date_column,
       count(*) FILTER (WHERE form = 'day') AS n_day,
       count(*) FILTER (WHERE form = 'month') AS n_month,
       count(*) FILTER (WHERE form = 'year') AS n_year,
       count(*) FILTER (WHERE form = 'null') AS n_null,
       count(*) FILTER (WHERE form = 'malformed') AS n_malformed
FROM f
GROUP BY date_column
