-- Running totals of every journal and author per date, counted from all publications at once.
WITH pubs AS (
  SELECT @PUBLICATION_DATE:date@ AS d, journal.id AS journal_id, altmetrics.score AS s, authors
  FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
entries AS (
  SELECT 'journal' AS history, journal_id AS entity_id, d, s FROM pubs
  UNION ALL
  SELECT 'author', a.researcher_id, d, s FROM (SELECT unnest(authors) AS a, d, s FROM pubs WHERE s IS NOT NULL)
  WHERE a.researcher_id IS NOT NULL),
per_date AS (SELECT history, entity_id, d AS date, count(*) AS n_entries, sum(s) AS score FROM entries GROUP BY 1, 2, 3)
SELECT *, sum(n_entries) OVER w AS total_entries, sum(score) OVER w AS total_score FROM per_date
WINDOW w AS (PARTITION BY history, entity_id ORDER BY date NULLS FIRST)
