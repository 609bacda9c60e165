-- Concepts outside the ML vocabulary: how they go with its terms, and which term they may misspell.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(list_distinct([c.concept FOR c IN concepts]), []) AS held
  FROM (SELECT concepts FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1
        UNION ALL SELECT concepts FROM patents UNION ALL SELECT concepts FROM datasets)),
marked AS (SELECT *, list_has_any(held, [@ML_TERMS@]) AS is_ml FROM docs),
total AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (is_ml)::DOUBLE AS m FROM marked),
counted AS (
  SELECT concept, count(*) AS h, count(*) FILTER (is_ml) AS b
  FROM (SELECT unnest(held) AS concept, is_ml FROM marked)
  WHERE concept IS NOT NULL AND concept NOT IN (@ML_TERMS@) GROUP BY 1),
cells AS (
  SELECT concept, h, b, m, n, unnest([b, h - b, m - b, n - m - h + b]) AS seen,
         unnest([h * m / n, h * (n - m) / n, (n - h) * m / n, (n - h) * (n - m) / n]) AS expected
  FROM counted, total),
ratios AS (
  SELECT concept, any_value(h) AS h, any_value(b) AS b, any_value(h * m / n) AS expected,
         2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS ratio
  FROM cells GROUP BY 1),
terms AS (SELECT term, replace(lower(term), ' ', '') AS plain FROM (SELECT unnest([@ML_TERMS@]) AS term))
SELECT concept, h AS n_documents, b AS n_ml_documents,
       round(CASE WHEN b < expected THEN -ratio ELSE ratio END, 6) + 0.0 AS association,
       coalesce(
         (SELECT min(term) FROM terms WHERE plain = replace(lower(concept), ' ', '')),
         (SELECT min(term) FROM terms WHERE length(plain) >= 5 AND levenshtein(plain, replace(lower(concept), ' ', '')) = 1)
       ) AS variant_of
FROM ratios
