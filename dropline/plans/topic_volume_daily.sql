-- Messages, bytes, distinct keys and unkeyed messages per topic and UTC day, redeliveries removed.
WITH m AS (SELECT DISTINCT topic, topic_partition, msg_offset, msg_key, msg_value, msg_time FROM topic_messages)
SELECT topic, CAST(timezone('UTC', msg_time) AS DATE) AS day, count(*) AS messages,
       CAST(sum(octet_length(msg_value)) AS BIGINT) AS bytes, count(DISTINCT msg_key) AS keys,
       count(*) FILTER (WHERE msg_key IS NULL) AS unkeyed
FROM m GROUP BY 1, 2
