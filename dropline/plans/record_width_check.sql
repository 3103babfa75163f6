-- Lines of readable files whose width in code points is not 97.
WITH b AS (
  SELECT file_id, try(decode(content)) AS t0 FROM drop_files
  WHERE NOT is_dir AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.') OR suffix(file_name, '._COPYING_'))),
t AS (
  SELECT file_id, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM b WHERE t0 IS NOT NULL),
a AS (
  SELECT file_id, t, string_split_regex(t, '\r\n|\r|\n') AS parts FROM t),
l AS (
  SELECT file_id,
         CASE WHEN t = '' THEN []::VARCHAR[]
              WHEN suffix(t, chr(10)) OR suffix(t, chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM a),
x AS (
  SELECT file_id, CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS value FROM l)
SELECT file_id, line_no, CAST(length(value) AS INTEGER) AS width FROM x WHERE length(value) <> 97
