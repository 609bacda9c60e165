-- Running journal count and score total up to each publication's date, peers and undated rows included.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
r AS (
  SELECT id, journal.id AS journal_id, @PUBLICATION_DATE:date@ AS d, altmetrics.score AS s FROM pubs)
SELECT id, journal_id,
       count(*) OVER w AS num_publications,
       CAST(sum(s) OVER w AS BIGINT) AS total_score,
       CAST(sum(s) OVER w AS DOUBLE) / count(*) OVER w AS journal_impact_score
FROM r
WINDOW w AS (PARTITION BY journal_id ORDER BY d ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
