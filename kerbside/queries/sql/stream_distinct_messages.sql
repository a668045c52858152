-- Distinct messages per topic and key.
SELECT topic, hex(msg_key) AS key_hex, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT topic, msg_key, msg_value, headers FROM topic_messages)
GROUP BY ALL
