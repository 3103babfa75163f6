-- Files in each host's latest '/outbound' run with no captured version of that name in zone bank.
WITH runs AS (
  SELECT host, listing_id, max(listed_at) AS listed_at FROM remote_entries WHERE remote_dir = '/outbound'
  GROUP BY host, listing_id),
latest AS (
  SELECT host, listing_id FROM (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY listed_at DESC, listing_id DESC) AS r FROM runs)
  WHERE r = 1)
SELECT DISTINCT e.host, e.entry_name, e.size_bytes, e.modified_at
FROM remote_entries e JOIN latest l ON l.host = e.host AND l.listing_id = e.listing_id
WHERE e.remote_dir = '/outbound' AND e.entry_type = 'file'
  AND NOT EXISTS (SELECT 1 FROM drop_files d WHERE d.zone = 'bank' AND d.file_name = e.entry_name)
