-- One row per distinct (zone, file_name, kind, observed_at); null names group together.
SELECT zone, file_name, kind, observed_at, count(*) AS deliveries, max(event_count) AS event_count,
       min(received_at) AS first_received_at
FROM fs_events GROUP BY zone, file_name, kind, observed_at
