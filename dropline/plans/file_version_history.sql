-- Versions of each (zone, file_name) in (modified_at, file_id) order, linked to the one before.
WITH v AS (
  SELECT file_id, zone, file_name, size_bytes, content,
         row_number() OVER w AS version_no,
         lag(file_id) OVER w AS prev_file_id,
         lag(size_bytes) OVER w AS prev_size,
         lag(content) OVER w AS prev_content
  FROM drop_files
  WINDOW w AS (PARTITION BY zone, file_name ORDER BY modified_at, file_id))
SELECT file_id, zone, file_name, CAST(version_no AS INTEGER) AS version_no, prev_file_id,
       CASE WHEN version_no > 1 THEN size_bytes - prev_size END AS size_delta,
       CASE WHEN version_no > 1 THEN (content IS NULL AND prev_content IS NULL)
                                     OR coalesce(content = prev_content, false) END AS same_bytes
FROM v
