-- Messages per topic partition, share of the topic, and the partition's top key.
WITH m AS (SELECT DISTINCT topic, topic_partition, msg_offset, msg_key FROM topic_messages),
p AS (SELECT topic, topic_partition, count(*) AS messages FROM m GROUP BY 1, 2),
t AS (SELECT topic, sum(messages) AS tot FROM p GROUP BY 1),
k AS (
  SELECT topic, topic_partition, msg_key, count(*) AS n,
         row_number() OVER (PARTITION BY topic, topic_partition ORDER BY count(*) DESC, msg_key) AS r
  FROM m WHERE msg_key IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.topic, p.topic_partition, p.messages, CAST(p.messages AS DOUBLE) / t.tot AS share,
       decode(k.msg_key) AS top_key, k.n AS top_key_messages
FROM p JOIN t USING (topic) LEFT JOIN k ON k.topic = p.topic AND k.topic_partition = p.topic_partition AND k.r = 1
