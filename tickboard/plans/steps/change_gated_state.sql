SELECT ccy_couple, arg_max(rate, msg_offset) AS rate, arg_max(change, msg_offset) AS change,
    max(msg_offset) AS msg_offset, min(msg_offset) AS first_offset, count(*) AS updates
FROM accepted_messages
GROUP BY ccy_couple
