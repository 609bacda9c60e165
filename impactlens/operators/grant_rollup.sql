-- Matched grant links per publication: count, longest activity list, summed funding.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
links AS (SELECT id, unnest(supporting_grant_ids) AS grant_id FROM pubs)
SELECT l.id,
       count(*) AS num_associated_grants,
       max(len(g.active_years)) AS years_active,
       sum(g.funding_eur) AS total_grant_amount
FROM links l JOIN grants g ON g.id = l.grant_id
GROUP BY l.id
