-- Publications named by Gold star datasets, with their impact features.
WITH s AS (@QUERY:dataset_scores_exact@),
gold AS (SELECT publication_id AS id, count(*) AS n_gold_datasets FROM s WHERE segment = 'Gold star' GROUP BY 1),
pf AS (@QUERY:publication_features@)
SELECT g.id, g.n_gold_datasets, pf.alt_score, pf.journal_impact_score, pf.ML_relevance
FROM gold g JOIN pf ON pf.id = g.id
