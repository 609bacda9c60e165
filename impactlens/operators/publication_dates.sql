-- Normalised publication date: exact yyyy-MM-dd or yyyy-MM, real days only.
WITH pubs AS (SELECT * FROM publications QUALIFY row_number() OVER (PARTITION BY id) = 1),
d AS (SELECT id, date AS raw_date, @PUBLICATION_DATE:date@ AS publication_date FROM pubs)
SELECT id, raw_date, publication_date,
       CASE WHEN publication_date IS NULL THEN 'none'
            WHEN length(raw_date) = 10 THEN 'day'
            ELSE 'month' END AS precision
FROM d
