-- Lines of every readable created file in zone bank (no name width limit), numbered from 1.
WITH v AS (
  SELECT d.file_id, d.zone, d.file_name, d.modified_at, d.content,
         row_number() OVER w AS n, lag(d.modified_at) OVER w AS prev_at
  FROM drop_files d WHERE NOT d.is_dir
  WINDOW w AS (PARTITION BY d.zone, d.file_name ORDER BY d.modified_at, d.file_id)),
del AS (
  SELECT DISTINCT zone, file_name, observed_at FROM fs_events
  WHERE kind = 'ENTRY_DELETE' AND file_name IS NOT NULL),
k AS (
  SELECT v.*, try(decode(v.content)) AS t0 FROM v
  WHERE v.zone = 'bank'
    AND NOT (starts_with(v.file_name, '_') OR starts_with(v.file_name, '.') OR suffix(v.file_name, '._COPYING_'))
    AND (v.n = 1 OR EXISTS (
         SELECT 1 FROM del WHERE del.zone = v.zone AND del.file_name = v.file_name
           AND del.observed_at > v.prev_at AND del.observed_at <= v.modified_at))),
t AS (
  SELECT file_id, file_name, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM k WHERE t0 IS NOT NULL),
a AS (
  SELECT *, string_split_regex(t, '\r\n|\r|\n') AS parts FROM t),
l AS (
  SELECT file_id, file_name,
         CASE WHEN t = '' THEN []::VARCHAR[]
              WHEN suffix(t, chr(10)) OR suffix(t, chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM a)
SELECT file_id, file_name, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS value FROM l
