-- Ids delivered more than once, copy count and whether all copies are equal.
SELECT p.id, count(*) AS n_copies, count(DISTINCT p) = 1 AS identical
FROM publications p
GROUP BY p.id
HAVING count(*) >= 2
