-- What each folder listed at 2026-05-01 00:00 UTC: latest version per name, unless deleted after it.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY zone, file_name ORDER BY modified_at DESC, file_id DESC) AS r
  FROM drop_files WHERE modified_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00')
SELECT zone, file_name, file_id, is_dir, size_bytes, modified_at FROM v
WHERE r = 1 AND NOT EXISTS (
  SELECT 1 FROM fs_events e
  WHERE e.kind = 'ENTRY_DELETE' AND e.zone = v.zone AND e.file_name = v.file_name
    AND e.observed_at > v.modified_at AND e.observed_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00')
