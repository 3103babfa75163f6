-- Transformed-zone versions whose bytes equal the preceding version's.
WITH v AS (
  SELECT file_id, file_name, content,
         lag(file_id) OVER w AS prev_file_id, lag(content) OVER w AS prev_content,
         row_number() OVER w AS n
  FROM drop_files WHERE zone = 'transformed' AND NOT is_dir
  WINDOW w AS (PARTITION BY file_name ORDER BY modified_at, file_id)),
s AS (
  SELECT * FROM v WHERE n > 1 AND ((content IS NULL AND prev_content IS NULL) OR coalesce(content = prev_content, false))),
h AS (
  SELECT *, coalesce(hex(content), '') AS h0 FROM s),
b AS (
  SELECT *, CASE WHEN starts_with(h0, 'EFBBBF') THEN substr(h0, 7) ELSE h0 END AS h FROM h),
k AS (
  SELECT *, regexp_extract_all(h, '0D0A|0D|0A|..') AS tk FROM b)
SELECT file_id, file_name, prev_file_id,
       CAST(len(list_filter(tk, lambda x: x IN ('0D0A', '0D', '0A')))
            + CASE WHEN h <> '' AND NOT (suffix(h, '0D') OR suffix(h, '0A')) THEN 1 ELSE 0 END AS BIGINT) AS lines,
       CAST(coalesce(octet_length(content), 0) AS BIGINT) AS bytes
FROM k
