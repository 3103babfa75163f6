-- Files with equal non-null size and time in a directory's last two runs.
WITH runs AS (
  SELECT host, remote_dir, listing_id, max(listed_at) AS listed_at FROM remote_entries
  GROUP BY host, remote_dir, listing_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY host, remote_dir ORDER BY listed_at DESC, listing_id DESC) AS r
  FROM runs),
e AS (
  SELECT DISTINCT host, remote_dir, listing_id, entry_name, entry_type, size_bytes, modified_at
  FROM remote_entries WHERE entry_type = 'file'),
a AS (SELECT e.* FROM ranked k JOIN e USING (host, remote_dir, listing_id) WHERE k.r = 1),
b AS (SELECT e.* FROM ranked k JOIN e USING (host, remote_dir, listing_id) WHERE k.r = 2)
SELECT a.host, a.remote_dir, a.entry_name, a.size_bytes, a.modified_at
FROM a JOIN b ON a.host = b.host AND a.remote_dir = b.remote_dir AND a.entry_name = b.entry_name
WHERE a.size_bytes IS NOT NULL AND a.modified_at IS NOT NULL
  AND a.size_bytes = b.size_bytes AND a.modified_at = b.modified_at
