-- The messages whose value is a JSON object.
SELECT *
FROM (
    SELECT *, CASE WHEN json_valid(TRY(decode(msg_value))) THEN decode(msg_value)::JSON END AS body
    FROM topic_messages
)
WHERE json_type(body) = 'OBJECT'
