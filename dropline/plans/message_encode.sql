-- Every line of valid UTF-8 versions in routed zones as UTF-8 key and value bytes, per route.
WITH b AS (
  SELECT file_id, zone, file_name, try(decode(content)) AS t0 FROM drop_files WHERE NOT is_dir),
t AS (
  SELECT file_id, zone, file_name, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM b WHERE t0 IS NOT NULL),
a AS (
  SELECT *, string_split_regex(t, '\r\n|\r|\n') AS parts FROM t),
l AS (
  SELECT file_id, zone, file_name,
         CASE WHEN t = '' THEN []::VARCHAR[]
              WHEN suffix(t, chr(10)) OR suffix(t, chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM a),
x AS (
  SELECT file_id, zone, file_name, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no,
         unnest(lines) AS value FROM l)
SELECT r.route, x.file_id, x.line_no, encode(x.file_name) AS msg_key, encode(x.value) AS msg_value
FROM x JOIN ingest_routes r ON r.zone = x.zone
