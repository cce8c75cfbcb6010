SELECT msg_offset, sent_at, outcome, ccy_couple, rate, change
FROM decoded_messages LEFT JOIN valid_messages USING (msg_offset, sent_at)
