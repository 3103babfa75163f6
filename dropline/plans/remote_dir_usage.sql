-- Entries by type, file bytes and newest time per directory at its latest run.
WITH runs AS (
  SELECT host, remote_dir, listing_id, max(listed_at) AS listed_at FROM remote_entries
  GROUP BY host, remote_dir, listing_id),
latest AS (
  SELECT host, remote_dir, listing_id FROM (
    SELECT *, row_number() OVER (PARTITION BY host, remote_dir ORDER BY listed_at DESC, listing_id DESC) AS r
    FROM runs) WHERE r = 1),
e AS (
  SELECT DISTINCT ON (host, remote_dir, listing_id, entry_name)
         host, remote_dir, listing_id, entry_name, entry_type, size_bytes, modified_at
  FROM remote_entries WHERE entry_name NOT IN ('.', '..'))
SELECT l.host, l.remote_dir,
       count(e.entry_name) FILTER (WHERE e.entry_type = 'file') AS files,
       count(e.entry_name) FILTER (WHERE e.entry_type = 'dir') AS dirs,
       count(e.entry_name) FILTER (WHERE e.entry_type = 'link') AS links,
       CAST(coalesce(sum(e.size_bytes) FILTER (WHERE e.entry_type = 'file'), 0) AS BIGINT) AS file_bytes,
       max(e.modified_at) AS newest
FROM latest l LEFT JOIN e ON e.host = l.host AND e.remote_dir = l.remote_dir AND e.listing_id = l.listing_id
GROUP BY l.host, l.remote_dir
