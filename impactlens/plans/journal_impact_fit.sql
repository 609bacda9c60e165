-- Least-squares line of score on journal impact score over scored publications.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
ji AS (@QUERY:journal_impact@),
r AS (
  SELECT CAST(p.altmetrics.score AS DOUBLE) AS y, ji.journal_impact_score AS x
  FROM pubs p JOIN ji ON ji.id = p.id
  WHERE p.altmetrics.score IS NOT NULL AND ji.journal_impact_score IS NOT NULL)
SELECT CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(y, x), 2) END AS r2,
       count(*) AS n_rows
FROM r
