-- Portfolio rows per (expiry year, office group).
WITH pp AS (@QUERY:patent_portfolio@)
SELECT CAST(year(expiration_date) AS INTEGER) AS expiry_year, jurisdiction,
       count(*) AS n_expiring,
       count(*) FILTER (WHERE contains_ML) AS n_ml,
       count(*) FILTER (WHERE patent_length_years < 0) AS n_expiry_before_grant
FROM pp
GROUP BY ALL
