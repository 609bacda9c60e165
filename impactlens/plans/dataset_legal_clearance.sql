-- Per dataset worth adopting: patents of the portfolio tied to its publication from either side.
WITH s AS (@QUERY:dataset_scores_exact@),
starred AS (SELECT id, title, segment, publication_id FROM s WHERE segment IN ('Gold star', 'Silver star')),
portfolio AS (@QUERY:patent_portfolio@),
links AS (
  SELECT unnest(publication_ids) AS publication_id, id AS patent_id FROM patents
  UNION
  SELECT id, unnest(patent_ids) FROM publications),
tied AS (
  SELECT l.publication_id, count(*) AS n, count(*) FILTER (WHERE p.contains_ML) AS n_ml, max(p.expiration_date) AS last_expiry
  FROM links l JOIN portfolio p ON p.id = l.patent_id GROUP BY 1)
SELECT s.id, s.title, s.segment, coalesce(t.n, 0) AS n_patents, coalesce(t.n_ml, 0) AS n_ml_patents, t.last_expiry
FROM starred s LEFT JOIN tied t USING (publication_id)
