SELECT message_id, received_at, coalesce(octet_length(value), 0) AS payload_bytes,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN (doc ->> 'timestamp') IS NULL THEN 'no_timestamp'
            ELSE 'bad_timestamp' END AS reason
FROM payloads
WHERE sent_at IS NULL
