WITH windowed AS (
    SELECT *, (floor(epoch_us(sent_at) / 60000000)::BIGINT - unnest(range(5))) * 60000
        AS window_start
    FROM decoded_messages LEFT JOIN valid_messages USING (msg_offset, sent_at)
)
SELECT window_start, count(*) AS n_messages, count(*) FILTER (outcome <> 'ok') AS n_invalid,
    count(DISTINCT ccy_couple) AS n_pairs,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM windowed
GROUP BY window_start
