SELECT msg_offset, ccy_couple, rate, change,
    row_number() OVER (PARTITION BY ccy_couple ORDER BY msg_offset) AS update_no, previous_change
FROM accepted_messages
