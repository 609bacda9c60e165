-- Per (journal, year): volume, score, and running totals over years (undated first).
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
g AS (
  SELECT journal.id AS journal_id, CAST(year(@PUBLICATION_DATE:date@) AS INTEGER) AS year,
         count(*) AS n_publications, CAST(sum(altmetrics.score) AS BIGINT) AS total_score
  FROM pubs GROUP BY 1, 2)
SELECT journal_id, year, n_publications, total_score,
       CAST(sum(n_publications) OVER w AS BIGINT) AS cum_publications,
       CAST(sum(total_score) OVER w AS BIGINT) AS cum_score,
       CAST(sum(total_score) OVER w AS DOUBLE) / sum(n_publications) OVER w AS cum_impact
FROM g
WINDOW w AS (PARTITION BY journal_id ORDER BY year ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
