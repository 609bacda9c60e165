-- Per journal id: most frequent title, volume, scores and citations.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
titles AS (
  SELECT journal.id AS jid, journal.title AS t, count(*) AS n
  FROM pubs WHERE journal.title IS NOT NULL GROUP BY 1, 2),
best AS (SELECT jid, t FROM titles QUALIFY row_number() OVER (PARTITION BY jid ORDER BY n DESC, t ASC) = 1),
agg AS (
  SELECT journal.id AS journal_id, count(*) AS n_publications, count(altmetrics.score) AS n_scored,
         CAST(sum(altmetrics.score) AS BIGINT) AS total_score, avg(altmetrics.score) AS mean_score,
         CAST(sum(coalesce(citations_count, 0)) AS BIGINT) AS total_citations
  FROM pubs GROUP BY 1)
SELECT a.journal_id, b.t AS journal_title, a.n_publications, a.n_scored, a.total_score, a.mean_score, a.total_citations
FROM agg a LEFT JOIN best b ON a.journal_id IS NOT DISTINCT FROM b.jid
