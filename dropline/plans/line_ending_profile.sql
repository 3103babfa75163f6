-- Line terminator counts, byte order mark, final break and style per file version, from the bytes.
WITH h AS (
  SELECT file_id, coalesce(hex(content), '') AS h FROM drop_files WHERE NOT is_dir),
k AS (
  SELECT *, regexp_extract_all(h, '0D0A|0D|0A|..') AS tk FROM h),
c AS (
  SELECT file_id,
         CAST(len(list_filter(tk, lambda x: x = '0D0A')) AS BIGINT) AS crlf,
         CAST(len(list_filter(tk, lambda x: x = '0A')) AS BIGINT) AS lf,
         CAST(len(list_filter(tk, lambda x: x = '0D')) AS BIGINT) AS cr,
         starts_with(h, 'EFBBBF') AS has_bom,
         (suffix(h, '0D') OR suffix(h, '0A')) AS final_break
  FROM k)
SELECT file_id, crlf, lf, cr, has_bom, final_break,
       CASE WHEN crlf = 0 AND lf = 0 AND cr = 0 THEN 'none'
            WHEN lf = 0 AND cr = 0 THEN 'crlf'
            WHEN crlf = 0 AND cr = 0 THEN 'lf'
            WHEN crlf = 0 AND lf = 0 THEN 'cr'
            ELSE 'mixed' END AS style
FROM c
