-- One row per distinct event with the event_count and time of its earliest delivery.
SELECT zone, file_name, kind, observed_at, arg_min(event_count, received_at) AS event_count,
       min(received_at) AS received_at
FROM fs_events GROUP BY zone, file_name, kind, observed_at
