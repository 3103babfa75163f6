-- Versions, lines and bytes per zone and UTC day of modification.
WITH h AS (
  SELECT zone, CAST(timezone('UTC', modified_at) AS DATE) AS day, coalesce(hex(content), '') AS h0,
         coalesce(octet_length(content), 0) AS bytes
  FROM drop_files WHERE NOT is_dir),
b AS (
  SELECT *, CASE WHEN starts_with(h0, 'EFBBBF') THEN substr(h0, 7) ELSE h0 END AS h FROM h),
k AS (
  SELECT *, regexp_extract_all(h, '0D0A|0D|0A|..') AS tk FROM b)
SELECT zone, day, count(*) AS versions,
       CAST(sum(len(list_filter(tk, lambda x: x IN ('0D0A', '0D', '0A')))
                + CASE WHEN h <> '' AND NOT (suffix(h, '0D') OR suffix(h, '0A')) THEN 1 ELSE 0 END) AS BIGINT) AS lines,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM k GROUP BY zone, day
