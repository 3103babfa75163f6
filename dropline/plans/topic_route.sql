-- Each file version with every route watching its zone.
SELECT d.file_id, d.zone, r.route, r.topic, r.stamp_header, r.replay_on_modify
FROM drop_files d JOIN ingest_routes r ON r.zone = d.zone WHERE NOT d.is_dir
