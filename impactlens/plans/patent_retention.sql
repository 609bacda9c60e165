-- Patents in force per subject type at each year end, and their ratio to 2023.
WITH pp AS (@QUERY:patent_portfolio@),
t AS (
  SELECT patent_type,
         CAST(sum(active_2023) AS BIGINT) AS total_2023,
         CAST(sum(active_2024) AS BIGINT) AS total_2024,
         CAST(sum(active_2025) AS BIGINT) AS total_2025,
         CAST(sum(active_2026) AS BIGINT) AS total_2026,
         CAST(sum(active_2027) AS BIGINT) AS total_2027,
         CAST(sum(active_2028) AS BIGINT) AS total_2028,
         CAST(sum(active_2029) AS BIGINT) AS total_2029,
         CAST(sum(active_2030) AS BIGINT) AS total_2030,
         CAST(sum(active_2031) AS BIGINT) AS total_2031,
         CAST(sum(active_2032) AS BIGINT) AS total_2032,
         CAST(sum(active_2033) AS BIGINT) AS total_2033
  FROM pp GROUP BY patent_type)
SELECT *,
       1 - (total_2023 - total_2023) / nullif(total_2023, 0) AS retention_2023,
       1 - (total_2023 - total_2024) / nullif(total_2023, 0) AS retention_2024,
       1 - (total_2023 - total_2025) / nullif(total_2023, 0) AS retention_2025,
       1 - (total_2023 - total_2026) / nullif(total_2023, 0) AS retention_2026,
       1 - (total_2023 - total_2027) / nullif(total_2023, 0) AS retention_2027,
       1 - (total_2023 - total_2028) / nullif(total_2023, 0) AS retention_2028,
       1 - (total_2023 - total_2029) / nullif(total_2023, 0) AS retention_2029,
       1 - (total_2023 - total_2030) / nullif(total_2023, 0) AS retention_2030,
       1 - (total_2023 - total_2031) / nullif(total_2023, 0) AS retention_2031,
       1 - (total_2023 - total_2032) / nullif(total_2023, 0) AS retention_2032,
       1 - (total_2023 - total_2033) / nullif(total_2023, 0) AS retention_2033
FROM t
