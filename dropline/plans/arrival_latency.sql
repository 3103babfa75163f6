-- First create/modify event at or after each version's write and before the next version's write.
WITH v AS (
  SELECT file_id, zone, file_name, modified_at,
         lead(modified_at) OVER (PARTITION BY zone, file_name ORDER BY modified_at, file_id) AS next_at
  FROM drop_files WHERE NOT is_dir),
e AS (
  SELECT DISTINCT zone, file_name, kind, observed_at FROM fs_events
  WHERE kind IN ('ENTRY_CREATE', 'ENTRY_MODIFY') AND file_name IS NOT NULL),
f AS (
  SELECT v.file_id, min(e.observed_at) AS first_event_at
  FROM v JOIN e ON e.zone = v.zone AND e.file_name = v.file_name
   AND e.observed_at >= v.modified_at AND (v.next_at IS NULL OR e.observed_at < v.next_at)
  GROUP BY v.file_id)
SELECT v.file_id, v.zone, v.file_name, f.first_event_at,
       CAST(floor((epoch_us(f.first_event_at) - epoch_us(v.modified_at)) / 1000) AS BIGINT) AS latency_ms
FROM v LEFT JOIN f USING (file_id)
