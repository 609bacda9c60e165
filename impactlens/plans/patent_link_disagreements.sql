-- Publications whose own patent ids differ from the patents naming them.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
own AS (SELECT DISTINCT id, pid FROM (SELECT id, unnest(patent_ids) AS pid FROM pubs) WHERE pid IS NOT NULL),
cited AS (
  SELECT DISTINCT x.pub AS id, x.pat AS pid
  FROM (SELECT id AS pat, unnest(publication_ids) AS pub FROM patents) x
  JOIN pubs ON pubs.id = x.pub),
u AS (
  SELECT coalesce(o.id, c.id) AS id, coalesce(o.pid, c.pid) AS pid,
         o.pid IS NOT NULL AS is_own, c.pid IS NOT NULL AS is_cited
  FROM own o FULL JOIN cited c ON o.id = c.id AND o.pid = c.pid),
agg AS (
  SELECT u.id,
         count(*) FILTER (WHERE is_own) AS n_own,
         count(*) FILTER (WHERE is_cited) AS n_cited,
         count(*) FILTER (WHERE is_own AND is_cited) AS n_common,
         count(*) FILTER (WHERE is_own AND pt.id IS NULL) AS n_own_missing
  FROM u LEFT JOIN patents pt ON pt.id = u.pid
  GROUP BY u.id)
SELECT * FROM agg WHERE n_own <> n_common OR n_cited <> n_common
