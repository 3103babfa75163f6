-- Distinct file names with UTF-16 width (supplementary characters count 2) and padding to 32.
WITH n AS (
  SELECT DISTINCT file_name FROM drop_files WHERE NOT is_dir),
w AS (
  SELECT file_name,
         CAST(length(file_name) + length(regexp_replace(file_name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER)
           AS width
  FROM n)
SELECT file_name, width,
       CASE WHEN width <= 32 THEN file_name || repeat(' ', 32 - width) END AS padded,
       width <= 32 AS fits
FROM w
