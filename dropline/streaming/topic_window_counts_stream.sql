-- Messages and bytes per topic in ten-minute windows aligned to the hour, redeliveries counted once.
WITH m AS (SELECT DISTINCT topic, topic_partition, msg_offset, msg_value, msg_time FROM topic_messages),
b AS (
  SELECT topic, make_timestamptz(CAST(floor(epoch_us(msg_time) / 600000000) * 600000000 AS BIGINT)) AS window_start,
         octet_length(msg_value) AS n
  FROM m)
SELECT topic, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
       CAST(sum(n) AS BIGINT) AS bytes
FROM b GROUP BY topic, window_start
