-- Per calendar year: grants active in it (distinct years per grant) and their funding.
WITH y AS (
  SELECT funding_eur, unnest(list_distinct(list_filter(active_years, lambda x: x IS NOT NULL))) AS year FROM grants)
SELECT year, count(*) AS n_grants, sum(funding_eur) AS total_funding,
       count(*) FILTER (WHERE funding_eur IS NULL OR funding_eur = 0) AS n_unfunded
FROM y
GROUP BY year
