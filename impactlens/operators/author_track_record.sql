-- Per author entry of a scored publication, the researcher's running count and score; summed per publication.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
x AS (
  SELECT id, @PUBLICATION_DATE:date@ AS d, altmetrics.score AS s,
         coalesce(len(researcher_ids), 0) AS n_ids, unnest(authors) AS a
  FROM pubs WHERE altmetrics.score IS NOT NULL),
e AS (SELECT id, d, s, n_ids, struct_extract(a, 'researcher_id') AS rid FROM x
      WHERE struct_extract(a, 'researcher_id') IS NOT NULL),
r AS (
  SELECT id, rid, n_ids, count(*) OVER w AS prev_n, sum(s) OVER w AS prev_s
  FROM e
  WINDOW w AS (PARTITION BY rid ORDER BY d ASC NULLS FIRST
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id,
       count(DISTINCT rid) AS num_distinct_researchers,
       CAST(sum(prev_n) AS BIGINT) AS total_prev_pubs,
       CAST(sum(prev_s) AS BIGINT) AS total_prev_altmetrics,
       CASE WHEN max(n_ids) = 0 THEN NULL ELSE CAST(sum(prev_n) AS DOUBLE) / max(n_ids) END AS prev_pubs_per_auths,
       CASE WHEN max(n_ids) = 0 THEN NULL ELSE CAST(sum(prev_s) AS DOUBLE) / max(n_ids) END AS prev_altmetrics_per_auths
FROM r
GROUP BY id
