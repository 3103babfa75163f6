-- Entries created, deleted or modified between the listings at 2026-04-01 and 2026-04-15 UTC.
WITH l1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, file_name ORDER BY modified_at DESC, file_id DESC) AS r
    FROM drop_files WHERE modified_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00') v
  WHERE r = 1 AND NOT EXISTS (
    SELECT 1 FROM fs_events e WHERE e.kind = 'ENTRY_DELETE' AND e.zone = v.zone AND e.file_name = v.file_name
      AND e.observed_at > v.modified_at AND e.observed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00')),
l2 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY zone, file_name ORDER BY modified_at DESC, file_id DESC) AS r
    FROM drop_files WHERE modified_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00') v
  WHERE r = 1 AND NOT EXISTS (
    SELECT 1 FROM fs_events e WHERE e.kind = 'ENTRY_DELETE' AND e.zone = v.zone AND e.file_name = v.file_name
      AND e.observed_at > v.modified_at AND e.observed_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00'))
SELECT coalesce(l1.zone, l2.zone) AS zone, coalesce(l1.file_name, l2.file_name) AS file_name,
       CASE WHEN l1.file_id IS NULL THEN 'CREATE' WHEN l2.file_id IS NULL THEN 'DELETE' ELSE 'MODIFY' END AS kind,
       l1.file_id AS before_file_id, l2.file_id AS after_file_id
FROM l1 FULL OUTER JOIN l2 ON l1.zone = l2.zone AND l1.file_name = l2.file_name
WHERE l1.file_id IS NULL OR l2.file_id IS NULL
   OR l1.size_bytes IS DISTINCT FROM l2.size_bytes OR l1.modified_at IS DISTINCT FROM l2.modified_at
