-- The last value of each header name in each message.
SELECT message_id, h.key AS header_name, topic,
       nullif(TRY(decode(h.value)), '') AS header_value
FROM (
    SELECT message_id, topic, unnest(headers) AS h, generate_subscripts(headers, 1) AS place
    FROM topic_messages
)
WHERE h.key IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY message_id, h.key)
