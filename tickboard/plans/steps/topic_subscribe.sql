SELECT msg_offset, coalesce(octet_length(payload), 0) AS payload_bytes, count(*) AS deliveries
FROM rate_messages
GROUP BY ALL
