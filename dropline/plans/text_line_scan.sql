-- Lines of every file version with valid UTF-8 content: BOM dropped, split at CRLF, LF or CR.
WITH b AS (
  SELECT file_id, try(decode(content)) AS t0 FROM drop_files WHERE NOT is_dir),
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
  FROM a)
SELECT file_id, unnest(lines) AS value FROM l
