-- Journals' mean attention drawn towards the common mean by one-way random effects.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
ys AS (
  SELECT journal.id AS journal_id, altmetrics.score AS score, ln(1 + greatest(coalesce(altmetrics.score, 0), 0)) AS y
  FROM pubs WHERE journal.id IS NOT NULL),
js AS (SELECT journal_id, count(*) AS n, sum(score) / count(*) AS impact, avg(y) AS mj FROM ys GROUP BY 1),
common AS (SELECT avg(y) AS m, count(*) AS total, count(DISTINCT journal_id) AS k FROM ys),
within_journals AS (SELECT sum((y - mj) ** 2) / nullif(any_value(total - k), 0) AS w FROM ys JOIN js USING (journal_id), common),
between_journals AS (
  SELECT sum(n * (mj - m) ** 2) / nullif(any_value(k) - 1, 0) AS b,
         (any_value(total) - sum(n * n) / any_value(total)) / nullif(any_value(k) - 1, 0) AS c
  FROM js, common),
effect AS (SELECT w, CASE WHEN b > w THEN (b - w) / c WHEN b <= w THEN 0 END AS t FROM within_journals, between_journals)
SELECT journal_id, n AS n_publications, impact AS journal_impact_score,
       CASE WHEN t = 0 THEN exp(m) - 1 ELSE exp(m + (mj - m) * t / (t + w / n)) - 1 END AS adjusted_impact
FROM js, common, effect
