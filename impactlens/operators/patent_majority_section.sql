-- Most frequent first character of non-NULL cpc codes; ties to the lowest character.
WITH letters AS (
  SELECT id, left(c, 1) AS code FROM (SELECT id, unnest(cpc) AS c FROM patents) WHERE c IS NOT NULL),
counts AS (SELECT id, code, count(*) AS n FROM letters GROUP BY id, code)
SELECT id, code AS type_code, n AS n_codes, @CPC_NAME:code@ AS section_name
FROM counts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n DESC, code ASC) = 1
