-- Publications' links and countries, completed from the other tables.
WITH p AS (SELECT DISTINCT ON (id) * FROM publications),
own AS (
  SELECT id, 1 AS list, unnest(researcher_ids) AS v FROM p UNION ALL
  SELECT id, 2, unnest(patent_ids) FROM p UNION ALL
  SELECT id, 3, unnest(research_org_countries) FROM p UNION ALL
  SELECT id, 4, unnest(funder_countries) FROM p),
links AS (SELECT id, unnest(supporting_grant_ids) AS grant_id FROM p),
orgs AS (SELECT id, unnest(research_orgs) AS org_id FROM p),
known AS (
  SELECT id, list, v, TRUE AS given FROM own UNION ALL
  SELECT id, 1, a.researcher_id, FALSE FROM (SELECT id, unnest(authors) AS a FROM p) UNION ALL
  SELECT unnest(publication_ids), 2, id, FALSE FROM patents UNION ALL
  SELECT r.id, 3, o.country_code, FALSE FROM orgs r JOIN organisations o ON o.id = r.org_id UNION ALL
  SELECT l.id, 4, o.country_code, FALSE
  FROM links l JOIN grants g ON g.id = l.grant_id JOIN organisations o ON o.id = g.funder_org_id),
lists AS (
  SELECT id, list, list_sort(list(DISTINCT v)) AS vs, bool_or(given) AS given FROM known WHERE v IS NOT NULL GROUP BY id, list)
SELECT p.id,
       coalesce(any_value(vs) FILTER (WHERE list = 1), []) AS researcher_ids,
       coalesce(any_value(vs) FILTER (WHERE list = 2), []) AS patent_ids,
       coalesce(any_value(vs) FILTER (WHERE list = 3), []) AS research_org_countries,
       coalesce(any_value(vs) FILTER (WHERE list = 4), []) AS funder_countries,
       count(*) FILTER (WHERE NOT given) AS gaps_filled
FROM p LEFT JOIN lists USING (id) GROUP BY p.id
