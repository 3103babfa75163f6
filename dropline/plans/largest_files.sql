-- The ten file versions with the most lines (ties by file_id).
WITH h AS (
  SELECT file_id, zone, file_name, coalesce(hex(content), '') AS h0,
         CAST(coalesce(octet_length(content), 0) AS BIGINT) AS bytes
  FROM drop_files WHERE NOT is_dir),
b AS (
  SELECT *, CASE WHEN starts_with(h0, 'EFBBBF') THEN substr(h0, 7) ELSE h0 END AS h FROM h),
k AS (
  SELECT *, regexp_extract_all(h, '0D0A|0D|0A|..') AS tk FROM b),
c AS (
  SELECT file_id, zone, file_name, bytes,
         CAST(len(list_filter(tk, lambda x: x IN ('0D0A', '0D', '0A')))
              + CASE WHEN h <> '' AND NOT (suffix(h, '0D') OR suffix(h, '0A')) THEN 1 ELSE 0 END AS BIGINT)
           AS line_count
  FROM k)
SELECT CAST(row_number() OVER (ORDER BY line_count DESC, file_id) AS INTEGER) AS rank,
       file_id, zone, file_name, line_count, bytes
FROM c ORDER BY line_count DESC, file_id LIMIT 10
