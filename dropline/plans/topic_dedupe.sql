-- One row per (topic, topic_partition, msg_offset).
SELECT DISTINCT topic, topic_partition, msg_offset, msg_key, msg_value, msg_time FROM topic_messages
