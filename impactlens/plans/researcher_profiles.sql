-- Per researcher: distinct publications, scores, date range and journals.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
x AS (
  SELECT id, unnest(authors) AS a, altmetrics.score AS s, @PUBLICATION_DATE:date@ AS d, journal.id AS jid
  FROM pubs),
e AS (
  SELECT DISTINCT id, struct_extract(a, 'researcher_id') AS rid, s, d, jid
  FROM x WHERE struct_extract(a, 'researcher_id') IS NOT NULL)
SELECT rid AS researcher_id, count(*) AS n_publications, count(s) AS n_scored,
       CAST(sum(s) AS BIGINT) AS total_score, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT jid) AS n_journals
FROM e
GROUP BY rid
