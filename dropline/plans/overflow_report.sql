-- Distinct overflow events and their lost event counts per zone and UTC day.
WITH o AS (
  SELECT DISTINCT zone, kind, observed_at, event_count FROM fs_events WHERE kind = 'OVERFLOW')
SELECT zone, CAST(timezone('UTC', observed_at) AS DATE) AS day, count(*) AS overflows,
       CAST(sum(event_count) AS BIGINT) AS lost_events
FROM o GROUP BY 1, 2
