-- File versions whose listed size differs from the captured byte count.
SELECT file_id, zone, file_name, size_bytes, content_bytes, size_bytes - content_bytes AS missing_bytes
FROM (SELECT file_id, zone, file_name, size_bytes, CAST(coalesce(octet_length(content), 0) AS BIGINT) AS content_bytes
      FROM drop_files WHERE NOT is_dir)
WHERE size_bytes <> content_bytes
