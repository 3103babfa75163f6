-- Distinct named events kept per route: creates always, modifies on replaying routes.
WITH e AS (
  SELECT DISTINCT zone, file_name, kind, observed_at FROM fs_events WHERE file_name IS NOT NULL)
SELECT r.route, e.zone, e.file_name, e.kind, e.observed_at
FROM e JOIN ingest_routes r ON r.zone = e.zone
WHERE e.kind = 'ENTRY_CREATE' OR (e.kind = 'ENTRY_MODIFY' AND r.replay_on_modify)
