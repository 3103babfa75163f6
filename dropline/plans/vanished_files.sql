-- Names with a create event and no captured version in the same zone.
WITH e AS (
  SELECT DISTINCT zone, file_name, kind, observed_at FROM fs_events WHERE file_name IS NOT NULL),
g AS (
  SELECT zone, file_name,
         count(*) FILTER (WHERE kind = 'ENTRY_CREATE') AS creates,
         count(*) FILTER (WHERE kind = 'ENTRY_DELETE') AS deletes,
         min(observed_at) AS first_seen
  FROM e GROUP BY zone, file_name)
SELECT zone, file_name, creates, deletes, first_seen FROM g
WHERE creates > 0 AND NOT EXISTS (SELECT 1 FROM drop_files d WHERE d.zone = g.zone AND d.file_name = g.file_name)
