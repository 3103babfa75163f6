-- Every entry of each (host, remote_dir)'s most recent listing run, as returned.
WITH runs AS (
  SELECT host, remote_dir, listing_id, max(listed_at) AS listed_at FROM remote_entries
  GROUP BY host, remote_dir, listing_id),
latest AS (
  SELECT host, remote_dir, listing_id FROM (
    SELECT *, row_number() OVER (PARTITION BY host, remote_dir ORDER BY listed_at DESC, listing_id DESC) AS r
    FROM runs) WHERE r = 1)
SELECT e.host, e.remote_dir, e.listing_id, e.entry_name, e.entry_type
FROM remote_entries e JOIN latest USING (host, remote_dir, listing_id)
