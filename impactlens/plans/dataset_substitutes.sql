-- Per dataset that is difficult to access, the three closest in subject among those worth adopting.
WITH s AS (@QUERY:dataset_scores_exact@),
held AS (SELECT DISTINCT id, c.concept AS concept FROM (SELECT id, unnest(concepts) AS c FROM datasets) WHERE c.concept IS NOT NULL),
weights AS (SELECT concept, ln((SELECT count(*) FROM datasets) / count(*)) AS w FROM held GROUP BY concept),
h AS (SELECT id, concept, w FROM held JOIN weights USING (concept)),
total AS (SELECT id, sum(w) AS t FROM h GROUP BY id),
both_hold AS (
  SELECT a.id, b.id AS substitute_id, sum(a.w) AS w
  FROM h a JOIN h b USING (concept)
  WHERE a.id IN (SELECT id FROM s WHERE segment = 'Difficult to access')
    AND b.id IN (SELECT id FROM s WHERE segment IN ('Gold star', 'Silver star'))
  GROUP BY 1, 2 HAVING sum(a.w) > 0),
closeness AS (
  SELECT m.id, m.substitute_id, m.w / (x.t + y.t - m.w) AS similarity
  FROM both_hold m JOIN total x ON x.id = m.id JOIN total y ON y.id = m.substitute_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 6) DESC, substitute_id) AS position FROM closeness)
SELECT r.id, coalesce(k.position, 1) AS position, k.substitute_id, k.similarity, g.segment AS substitute_segment
FROM s r LEFT JOIN (SELECT * FROM ranked WHERE position <= 3) k ON k.id = r.id LEFT JOIN s g ON g.id = k.substitute_id
WHERE r.segment = 'Difficult to access'
