-- Line count per file version, counted on the bytes (hex pairs), so invalid UTF-8 still counts.
WITH h AS (
  SELECT file_id, zone, file_name, coalesce(hex(content), '') AS h0 FROM drop_files WHERE NOT is_dir),
b AS (
  SELECT *, CASE WHEN starts_with(h0, 'EFBBBF') THEN substr(h0, 7) ELSE h0 END AS h FROM h),
k AS (
  SELECT *, regexp_extract_all(h, '0D0A|0D|0A|..') AS tk FROM b)
SELECT file_id, zone, file_name,
       CAST(len(list_filter(tk, lambda x: x IN ('0D0A', '0D', '0A')))
            + CASE WHEN h <> '' AND NOT (suffix(h, '0D') OR suffix(h, '0A')) THEN 1 ELSE 0 END AS BIGINT)
         AS line_count
FROM k
