-- One audit row per route and eligible version: kind, line count, messages published.
WITH v AS (
  SELECT d.file_id, d.zone, d.file_name, d.modified_at, d.content,
         row_number() OVER w AS n, lag(d.modified_at) OVER w AS prev_at
  FROM drop_files d WHERE NOT d.is_dir
  WINDOW w AS (PARTITION BY d.zone, d.file_name ORDER BY d.modified_at, d.file_id)),
del AS (
  SELECT DISTINCT zone, file_name, observed_at FROM fs_events
  WHERE kind = 'ENTRY_DELETE' AND file_name IS NOT NULL),
k AS (
  SELECT v.*, (v.n = 1 OR EXISTS (
           SELECT 1 FROM del WHERE del.zone = v.zone AND del.file_name = v.file_name
             AND del.observed_at > v.prev_at AND del.observed_at <= v.modified_at)) AS is_creation,
         length(v.file_name) + length(regexp_replace(v.file_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS width,
         try(decode(coalesce(v.content, ''::BLOB))) IS NOT NULL AS valid,
         CASE WHEN starts_with(coalesce(hex(v.content), ''), 'EFBBBF') THEN substr(hex(v.content), 7)
              ELSE coalesce(hex(v.content), '') END AS h
  FROM v
  WHERE NOT (starts_with(v.file_name, '_') OR starts_with(v.file_name, '.') OR suffix(v.file_name, '._COPYING_'))),
c AS (
  SELECT k.*, regexp_extract_all(h, '0D0A|0D|0A|..') AS tk FROM k),
f AS (
  SELECT r.route, r.topic, r.replay_on_modify, r.name_width, c.file_id, c.file_name, c.modified_at,
         c.is_creation, c.width, c.valid,
         CASE WHEN c.valid THEN CAST(len(list_filter(c.tk, lambda x: x IN ('0D0A', '0D', '0A')))
              + CASE WHEN c.h <> '' AND NOT (suffix(c.h, '0D') OR suffix(c.h, '0A')) THEN 1 ELSE 0 END AS BIGINT)
         END AS line_count
  FROM c JOIN ingest_routes r ON r.zone = c.zone)
SELECT route, file_id, file_name, CASE WHEN is_creation THEN 'CREATE' ELSE 'MODIFY' END AS kind, line_count,
       CAST(CASE WHEN (is_creation OR replay_on_modify) AND width <= name_width AND valid THEN line_count ELSE 0 END
            AS BIGINT) AS published
FROM f
