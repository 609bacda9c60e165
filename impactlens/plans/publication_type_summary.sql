-- Per publication type: volume, scores, citations and researchers.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT type AS publication_type, count(*) AS n_publications, count(altmetrics.score) AS n_scored,
       avg(altmetrics.score) AS mean_score, max(altmetrics.score) AS max_score,
       avg(coalesce(citations_count, 0)) AS mean_citations,
       avg(coalesce(len(researcher_ids), 0)) AS mean_researchers
FROM pubs
GROUP BY type
