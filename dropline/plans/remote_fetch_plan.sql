WITH listed AS (
  SELECT host, remote_dir, listing_id, max(listed_at) AS listed_at FROM remote_entries GROUP BY host, remote_dir, listing_id
), runs AS (
  SELECT host, remote_dir, listing_id,
         row_number() OVER (PARTITION BY host, remote_dir ORDER BY listed_at DESC, listing_id DESC) AS recency
  FROM listed
), entry AS (
  SELECT DISTINCT e.host, e.remote_dir, e.entry_name, r.recency, e.entry_type, e.size_bytes, e.modified_at
  FROM remote_entries e JOIN runs r USING (host, remote_dir, listing_id) WHERE r.recency <= 2
), single AS (
  SELECT *, count(*) OVER (PARTITION BY host, remote_dir, entry_name, recency) AS variants FROM entry
)
SELECT f.feed, f.host, f.remote_dir, a.entry_name, f.zone, a.size_bytes, a.modified_at
FROM remote_feeds f
JOIN single a ON a.host = f.host AND a.remote_dir = f.remote_dir AND a.recency = 1 AND a.variants = 1 AND a.entry_type = 'file'
JOIN single b ON b.host = a.host AND b.remote_dir = a.remote_dir AND b.entry_name = a.entry_name AND b.recency = 2
  AND b.variants = 1 AND b.entry_type = 'file' AND b.size_bytes = a.size_bytes AND b.modified_at = a.modified_at
WHERE NOT EXISTS (
  SELECT 1 FROM remote_fetches d
  WHERE d.outcome = 'done' AND d.host = a.host AND d.remote_dir = a.remote_dir AND d.entry_name = a.entry_name
    AND d.size_bytes = a.size_bytes AND d.modified_at = a.modified_at)
