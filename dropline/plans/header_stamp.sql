-- Lines of valid UTF-8 files whose name fits 32 UTF-16 units; line 1 carries the header prefix.
WITH b AS (
  SELECT file_id, file_name, try(decode(content)) AS t0,
         length(file_name) + length(regexp_replace(file_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS width
  FROM drop_files WHERE NOT is_dir),
t AS (
  SELECT file_id, file_name, width,
         CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM b WHERE t0 IS NOT NULL AND width <= 32),
a AS (
  SELECT *, string_split_regex(t, '\r\n|\r|\n') AS parts FROM t),
l AS (
  SELECT file_id, file_name, width,
         CASE WHEN t = '' THEN []::VARCHAR[]
              WHEN suffix(t, chr(10)) OR suffix(t, chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM a),
x AS (
  SELECT file_id, file_name, width, len(lines) AS n,
         CAST(generate_subscripts(lines, 1) AS BIGINT) AS line_no, unnest(lines) AS line FROM l)
SELECT file_id, line_no,
       CASE WHEN line_no = 1
            THEN 'H' || CAST(n AS VARCHAR) || '|' || file_name || repeat(' ', 32 - width) || '##' || line
            ELSE line END AS value
FROM x
