-- Names with creates observed after at least one delete of the same zone and name.
WITH e AS (
  SELECT DISTINCT zone, file_name, kind, observed_at FROM fs_events WHERE file_name IS NOT NULL),
g AS (
  SELECT zone, file_name,
         min(observed_at) FILTER (WHERE kind = 'ENTRY_DELETE') AS first_delete_at,
         max(observed_at) FILTER (WHERE kind = 'ENTRY_CREATE') AS last_create_at
  FROM e GROUP BY zone, file_name),
r AS (
  SELECT e.zone, e.file_name, count(*) AS recreations FROM e JOIN g USING (zone, file_name)
  WHERE e.kind = 'ENTRY_CREATE' AND e.observed_at > g.first_delete_at GROUP BY e.zone, e.file_name)
SELECT r.zone, r.file_name, r.recreations, g.first_delete_at, g.last_create_at
FROM r JOIN g USING (zone, file_name)
