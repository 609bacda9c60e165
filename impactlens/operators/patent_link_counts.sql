-- Linking patents per publication id named in publication_ids, by status group.
WITH links AS (
  SELECT unnest(publication_ids) AS publication_id, @STATUS_GROUP:legal_status@ AS grp FROM patents)
SELECT publication_id,
       count(*) FILTER (WHERE grp = 'Active') AS num_active_patents,
       count(*) FILTER (WHERE grp = 'Pending') AS num_pending_patents,
       count(*) AS num_total_patents
FROM links
GROUP BY publication_id
