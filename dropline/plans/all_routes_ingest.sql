-- Messages of every route in ingest_routes.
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
         try(decode(v.content)) AS t0
  FROM v
  WHERE NOT (starts_with(v.file_name, '_') OR starts_with(v.file_name, '.') OR suffix(v.file_name, '._COPYING_'))),
p AS (
  SELECT r.route, r.topic, r.stamp_header, r.name_width, k.*
  FROM k JOIN ingest_routes r ON r.zone = k.zone
  WHERE (k.is_creation OR r.replay_on_modify) AND k.width <= r.name_width AND k.t0 IS NOT NULL),
t AS (
  SELECT *, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t FROM p),
a AS (
  SELECT *, string_split_regex(t, '\r\n|\r|\n') AS parts FROM t),
l AS (
  SELECT route, topic, stamp_header, name_width, width, file_id, file_name, modified_at, is_creation,
         CASE WHEN t = '' THEN []::VARCHAR[]
              WHEN suffix(t, chr(10)) OR suffix(t, chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM a),
x AS (
  SELECT route, topic, stamp_header, name_width, width, file_id, file_name, modified_at, is_creation,
         len(lines) AS cnt, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line
  FROM l),
msgs AS (
  SELECT route, topic, file_id, file_name, modified_at, is_creation, line_no,
         CASE WHEN stamp_header AND line_no = 1
              THEN 'H' || CAST(cnt AS VARCHAR) || '|' || file_name || repeat(' ', name_width - width) || '##' || line
              ELSE line END AS value
  FROM x)
SELECT route, topic, file_id, line_no, value FROM msgs
