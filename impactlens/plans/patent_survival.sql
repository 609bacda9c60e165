-- Product-limit estimate of the share of patents in force at each age, per subject type.
WITH pp AS (@QUERY:patent_portfolio@),
years AS (
  SELECT patent_type, year(@LENIENT_DATE:granted_date@) AS granted,
         unnest([2024, 2025, 2026, 2027, 2028, 2029, 2030, 2031, 2032, 2033]) AS y,
         unnest([active_2023, active_2024, active_2025, active_2026, active_2027,
                 active_2028, active_2029, active_2030, active_2031, active_2032]) AS before,
         unnest([active_2024, active_2025, active_2026, active_2027, active_2028,
                 active_2029, active_2030, active_2031, active_2032, active_2033]) AS after
  FROM pp),
ages AS (
  SELECT patent_type, y - granted AS age, count(*) AS n_at_risk, count(*) FILTER (after = 0) AS n_lapsed
  FROM years WHERE before = 1 GROUP BY 1, 2)
SELECT *, product(1 - n_lapsed / n_at_risk) OVER (PARTITION BY patent_type ORDER BY age) AS survival FROM ages
