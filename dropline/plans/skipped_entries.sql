-- Entries the ingest never reads, with the first matching reason.
SELECT file_id, zone, file_name, reason FROM (
  SELECT file_id, zone, file_name,
         CASE WHEN is_dir THEN 'directory'
              WHEN suffix(file_name, '._COPYING_') THEN 'temporary'
              WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden' END AS reason
  FROM drop_files) WHERE reason IS NOT NULL
