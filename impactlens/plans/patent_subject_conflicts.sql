-- Per dataset worth adopting, the ten machine-learning patents in force in 2023 that are closest in subject.
WITH s AS (@QUERY:dataset_scores_exact@),
portfolio AS (@QUERY:patent_portfolio@),
in_force AS (SELECT * FROM portfolio WHERE contains_ML AND active_2023 = 1),
records AS (SELECT 'd' AS kind, id, concepts FROM datasets UNION ALL SELECT 'p', id, concepts FROM patents),
held AS (SELECT DISTINCT kind, id, c.concept AS concept FROM (SELECT kind, id, unnest(concepts) AS c FROM records) WHERE c.concept IS NOT NULL),
weights AS (SELECT concept, ln((SELECT count(*) FROM records) / count(*)) AS w FROM held GROUP BY concept),
h AS (SELECT kind, id, concept, w FROM held JOIN weights USING (concept)),
total AS (SELECT kind, id, sum(w) AS t FROM h GROUP BY kind, id),
both_hold AS (
  SELECT a.id, b.id AS patent_id, sum(a.w) AS w
  FROM h a JOIN h b ON a.concept = b.concept AND a.kind = 'd' AND b.kind = 'p'
  WHERE a.id IN (SELECT id FROM s WHERE segment IN ('Gold star', 'Silver star')) AND b.id IN (SELECT id FROM in_force)
  GROUP BY 1, 2 HAVING sum(a.w) > 0),
closeness AS (
  SELECT m.id, m.patent_id, m.w / (x.t + y.t - m.w) AS similarity
  FROM both_hold m JOIN total x ON x.kind = 'd' AND x.id = m.id JOIN total y ON y.kind = 'p' AND y.id = m.patent_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 6) DESC, patent_id) AS position FROM closeness)
SELECT r.id AS dataset_id, r.position, r.patent_id, r.similarity, f.jurisdiction, f.current_assignees, f.expiration_date
FROM ranked r JOIN in_force f ON f.id = r.patent_id WHERE r.position <= 10
