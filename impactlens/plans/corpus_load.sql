-- Rows read, rejected for a missing id, repeated and kept, per table.
  SELECT 'publications' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) AS rows_rejected,
         count(*) - count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) - count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_duplicate,
         count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_kept
  FROM publications
UNION ALL
  SELECT 'grants' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) AS rows_rejected,
         count(*) - count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) - count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_duplicate,
         count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_kept
  FROM grants
UNION ALL
  SELECT 'organisations' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) AS rows_rejected,
         count(*) - count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) - count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_duplicate,
         count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_kept
  FROM organisations
UNION ALL
  SELECT 'patents' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) AS rows_rejected,
         count(*) - count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) - count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_duplicate,
         count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_kept
  FROM patents
UNION ALL
  SELECT 'datasets' AS table_name, count(*) AS rows_read,
         count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) AS rows_rejected,
         count(*) - count(*) FILTER (WHERE (id IS NULL OR trim(id) = '')) - count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_duplicate,
         count(DISTINCT id) FILTER (WHERE NOT (id IS NULL OR trim(id) = '')) AS rows_kept
  FROM datasets
