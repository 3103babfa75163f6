-- NEW, GONE and CHANGED entries between consecutive runs of each remote directory.
WITH runs AS (
  SELECT host, remote_dir, listing_id, max(listed_at) AS listed_at FROM remote_entries
  GROUP BY host, remote_dir, listing_id),
pairs AS (
  SELECT host, remote_dir, listing_id,
         lag(listing_id) OVER (PARTITION BY host, remote_dir ORDER BY listed_at, listing_id) AS prev_id
  FROM runs),
e AS (
  SELECT DISTINCT host, remote_dir, listing_id, entry_name, entry_type, size_bytes, modified_at
  FROM remote_entries WHERE entry_name NOT IN ('.', '..')),
cur AS (
  SELECT p.listing_id, p.host, p.remote_dir, e.entry_name, e.entry_type, e.size_bytes, e.modified_at
  FROM pairs p JOIN e ON e.host = p.host AND e.remote_dir = p.remote_dir AND e.listing_id = p.listing_id
  WHERE p.prev_id IS NOT NULL),
old AS (
  SELECT p.listing_id, p.host, p.remote_dir, e.entry_name, e.entry_type, e.size_bytes, e.modified_at
  FROM pairs p JOIN e ON e.host = p.host AND e.remote_dir = p.remote_dir AND e.listing_id = p.prev_id
  WHERE p.prev_id IS NOT NULL)
SELECT coalesce(c.listing_id, o.listing_id) AS listing_id, coalesce(c.host, o.host) AS host,
       coalesce(c.remote_dir, o.remote_dir) AS remote_dir, coalesce(c.entry_name, o.entry_name) AS entry_name,
       CASE WHEN o.entry_name IS NULL THEN 'NEW' WHEN c.entry_name IS NULL THEN 'GONE' ELSE 'CHANGED' END AS change
FROM cur c FULL OUTER JOIN old o
  ON c.host = o.host AND c.remote_dir = o.remote_dir AND c.listing_id = o.listing_id AND c.entry_name = o.entry_name
WHERE o.entry_name IS NULL OR c.entry_name IS NULL
   OR c.entry_type IS DISTINCT FROM o.entry_type OR c.size_bytes IS DISTINCT FROM o.size_bytes
   OR c.modified_at IS DISTINCT FROM o.modified_at
