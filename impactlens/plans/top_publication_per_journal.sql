-- Highest-scored publication per journal id, ties to the lowest id.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
s AS (SELECT journal.id AS journal_id, id, altmetrics.score AS score FROM pubs WHERE altmetrics.score IS NOT NULL)
SELECT journal_id, id, score, count(*) OVER (PARTITION BY journal_id) AS n_scored
FROM s
QUALIFY row_number() OVER (PARTITION BY journal_id ORDER BY score DESC, id ASC) = 1
