-- ML patents in every office group.
WITH pp AS (@QUERY:patent_portfolio@)
SELECT id, title, legal_status, jurisdiction, patent_type, ML_score, current_assignees, inventors,
       granted_date, expiration_date
FROM pp
WHERE contains_ML AND jurisdiction IN ('Worldwide', 'China', 'Europe', 'US', 'S. Korea', 'Other')
