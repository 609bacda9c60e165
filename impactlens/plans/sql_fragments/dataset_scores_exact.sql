WITH f AS (@QUERY:dataset_eligible@),
ic AS (
  SELECT max(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q25,
         max(v) FILTER (WHERE rn = ceil(0.50 * n)) AS q50,
         max(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q75
  FROM (SELECT CAST(impact AS DOUBLE) AS v, row_number() OVER (ORDER BY impact) AS rn, count(*) OVER () AS n
        FROM f )),
rc AS (
  SELECT max(v) FILTER (WHERE rn = ceil(0.25 * n)) AS q25,
         max(v) FILTER (WHERE rn = ceil(0.50 * n)) AS q50,
         max(v) FILTER (WHERE rn = ceil(0.75 * n)) AS q75
  FROM (SELECT CAST(relevance AS DOUBLE) AS v, row_number() OVER (ORDER BY relevance) AS rn, count(*) OVER () AS n
        FROM f WHERE relevance > 0)),
s AS (
  SELECT f.*,
         CASE WHEN relevance < rc.q25 THEN 1 WHEN relevance < rc.q50 THEN 2
              WHEN relevance < rc.q75 THEN 3 WHEN relevance >= rc.q75 THEN 4 END AS rs,
         CASE WHEN impact < ic.q25 THEN 1 WHEN impact < ic.q50 THEN 2
              WHEN impact < ic.q75 THEN 3 WHEN impact >= ic.q75 THEN 4 END AS isc,
         @ACCESSIBILITY:license_severity@ AS acc
  FROM f, ic, rc),
c AS (SELECT *, CAST(round((rs + isc) / 2.0) AS BIGINT) AS cmb FROM s)
SELECT *,
       CASE WHEN cmb = 4 AND acc >= 3 THEN 'Gold star'
            WHEN cmb = 3 AND acc >= 3 THEN 'Silver star'
            WHEN cmb IN (3, 4) AND acc < 3 THEN 'Difficult to access'
            WHEN cmb < 3 AND acc >= 3 THEN 'Accessible but irrelavent'
            WHEN cmb < 3 AND acc = 2 THEN 'Not very promising'
            WHEN cmb < 3 AND acc = 1 THEN 'Not worthwhile' END AS segment
FROM c
