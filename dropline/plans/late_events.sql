-- Distinct events whose earliest delivery came more than 3600 seconds after observation.
WITH g AS (
  SELECT zone, file_name, kind, observed_at, min(received_at) AS received_at
  FROM fs_events GROUP BY zone, file_name, kind, observed_at)
SELECT zone, file_name, kind, observed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(observed_at)) / 1000000) AS BIGINT) AS lateness_s
FROM g WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000
