-- Lines of every valid UTF-8 file version with the version's zone and stored file name.
WITH b AS (
  SELECT file_id, zone, file_name, try(decode(content)) AS t0 FROM drop_files WHERE NOT is_dir),
t AS (
  SELECT file_id, zone, file_name,
         CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t
  FROM b WHERE t0 IS NOT NULL),
a AS (
  SELECT *, string_split_regex(t, '\r\n|\r|\n') AS parts FROM t),
l AS (
  SELECT file_id, zone, file_name,
         CASE WHEN t = '' THEN []::VARCHAR[]
              WHEN suffix(t, chr(10)) OR suffix(t, chr(13)) THEN parts[1:len(parts) - 1]
              ELSE parts END AS lines
  FROM a)
SELECT file_id, zone, file_name, unnest(lines) AS value FROM l
