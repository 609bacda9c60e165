-- Journals of each health research area, ranked by impact score.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
board AS (@QUERY:journal_leaderboard@),
areas AS (
  SELECT DISTINCT id, journal.id AS journal_id, coalesce(v, 'Not specified') AS category
  FROM (SELECT id, journal, unnest(category_hra.values) AS v FROM pubs) WHERE journal.id IS NOT NULL),
counted AS (SELECT category, journal_id, count(*) AS n_in_area FROM areas GROUP BY 1, 2)
SELECT c.category, c.journal_id, b.journal_title, c.n_in_area, b.n_publications,
       b.total_score / b.n_publications AS journal_impact_score,
       rank() OVER (PARTITION BY c.category ORDER BY b.total_score / b.n_publications DESC NULLS LAST) AS area_rank
FROM counted c JOIN board b ON b.journal_id = c.journal_id
