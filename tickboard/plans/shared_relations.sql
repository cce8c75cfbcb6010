anchor AS (SELECT max(event_time) AS anchor_time FROM ticks),

usable AS (
    SELECT * FROM ticks WHERE event_time IS NOT NULL AND currency_pair IS NOT NULL AND rate <> 0
),

positive AS (SELECT * FROM usable WHERE rate > 0),

newest_ticks AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY currency_pair ORDER BY event_time DESC, event_id DESC) = 1
),

current_rates AS (
    SELECT currency_pair, rate AS current_rate
    FROM newest_ticks
    WHERE event_time >= (SELECT anchor_time FROM anchor) - 30000
),

baselines AS (
    SELECT currency_pair, arg_max(rate, (event_time, event_id)) AS yesterday_rate
    FROM usable
    WHERE event_time BETWEEN 1708466370000 AND 1708466400000
    GROUP BY currency_pair
),

report AS (
    SELECT currency_pair AS ccy_couple, round(current_rate, 5)::DECIMAL(16, 5) AS rate,
        $change_pct || '%' AS change
    FROM current_rates JOIN baselines USING (currency_pair)
),

report_text AS (
    SELECT concat_ws(',',
        CASE WHEN regexp_matches(ccy_couple, '[,"\r\n]')
            THEN '"' || replace(ccy_couple, '"', '""') || '"' ELSE ccy_couple END,
        rate, change) AS line_text
    FROM report
),

fitting_report AS (
    SELECT ccy_couple, rate::DECIMAL(10, 5) AS rate, change
    FROM report
    WHERE abs(rate) <= 99999.99999 AND length(change) <= 10 AND length(ccy_couple) <= 10
),

refreshed_minute_board AS (
    SELECT * FROM fitting_report
    UNION ALL
    SELECT * FROM minute_board ANTI JOIN fitting_report USING (ccy_couple)
),

closing_ticks AS (
    SELECT *, local_time::DATE AS close_date,
        epoch_ms(timezone('America/New_York', local_time::DATE + TIME '17:00')) AS close_time
    FROM (
        SELECT *, timezone('America/New_York', timezone('UTC', epoch_ms(event_time))) AS local_time
        FROM usable
    )
    WHERE local_time::TIME BETWEEN TIME '16:59:30' AND TIME '17:00:00'
),

closes AS (
    SELECT currency_pair, close_date, close_time, rate AS close_rate, event_id
    FROM closing_ticks
    QUALIFY row_number() OVER (
        PARTITION BY currency_pair, close_date ORDER BY event_time DESC, event_id DESC) = 1
),

minute_levels AS (
    SELECT currency_pair, floor(event_time / 60000)::BIGINT * 60000 AS minute_start,
        list_sort(list(rate))[(count(*) + 1) // 2]::DOUBLE AS level
    FROM positive
    GROUP BY ALL
),

hourly_returns AS (
    WITH levels AS (
        SELECT currency_pair, floor(event_time / 3600000)::BIGINT * 3600000 AS hour_start,
            list_sort(list(rate))[(count(*) + 1) // 2]::DOUBLE AS level
        FROM positive
        GROUP BY ALL
    )
    SELECT this.currency_pair, this.hour_start, ln(this.level / earlier.level) AS log_return
    FROM levels AS this JOIN levels AS earlier
        ON this.currency_pair = earlier.currency_pair
        AND this.hour_start = earlier.hour_start + 3600000
),

currency_ticks AS (
    SELECT *, currency_pair[1:3] AS base, currency_pair[4:6] AS counter
    FROM positive
    WHERE regexp_full_match(currency_pair, '[A-Z]{6}') AND currency_pair[1:3] <> currency_pair[4:6]
),

hourly_quotes AS (
    SELECT floor(event_time / 3600000)::BIGINT * 3600000 AS hour_start, base, counter,
        arg_max(rate, (event_time, event_id))::DOUBLE AS rate
    FROM currency_ticks
    GROUP BY ALL
),

live_quotes AS (
    SELECT grid_time, base, counter, arg_max(rate, (event_time, event_id)) AS rate
    FROM (SELECT *, ceil(event_time / 60000)::BIGINT * 60000 AS grid_time FROM currency_ticks)
    WHERE event_time >= grid_time - 30000
    GROUP BY ALL
),

parsed_lines AS (
    SELECT file_name, line_no, fields,
        CASE WHEN regexp_full_match(fields[1], '-?[0-9]+')
            THEN TRY_CAST(fields[1] AS BIGINT) END AS event_id,
        CASE WHEN regexp_full_match(fields[2], '-?[0-9]+')
            THEN TRY_CAST(fields[2] AS BIGINT) END AS event_time,
        fields[3] AS currency_pair,
        CASE WHEN regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(fields[4] AS DECIMAL(38, 10)) AS DECIMAL(20, 10)) END AS rate
    FROM (
        SELECT file_name, line_no, [
            nullif(
                CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                    THEN replace(field[2:-2], '""', '"') ELSE field END,
                '\N')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM tick_lines
        WHERE line_no <> 1
    )
),

line_faults AS (
    SELECT * FROM (
        SELECT file_name, line_no, unnest(CASE WHEN len(fields) <> 4 THEN ['field_count'] ELSE [
            CASE WHEN fields[1] IS NULL THEN 'null_id' END,
            CASE WHEN fields[1] IS NOT NULL AND event_id IS NULL THEN 'bad_id' END,
            CASE WHEN fields[2] IS NOT NULL AND event_time IS NULL THEN 'bad_time' END,
            CASE WHEN length(currency_pair) > 10 THEN 'long_pair' END,
            CASE WHEN fields[4] IS NOT NULL AND rate IS NULL THEN 'bad_rate' END
        ] END) AS rule_name
        FROM parsed_lines
    )
    WHERE rule_name IS NOT NULL
),

good_lines AS (
    SELECT * EXCLUDE (fields),
        row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) AS copy_no
    FROM parsed_lines ANTI JOIN line_faults USING (file_name, line_no)
),

decoded_messages AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(body, 'ccy_couple') = 'VARCHAR' AND json_type(body, 'change') = 'VARCHAR'
            AND json_type(body, 'rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'ok'
        ELSE 'bad_fields' END AS outcome
    FROM (SELECT DISTINCT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS body FROM rate_messages)
),

valid_messages AS (
    SELECT msg_offset, sent_at, body ->> 'ccy_couple' AS ccy_couple,
        TRY_CAST(body ->> 'rate' AS DOUBLE) AS rate, body ->> 'change' AS change
    FROM decoded_messages
    WHERE outcome = 'ok'
),

accepted_messages AS (
    SELECT msg_offset, ccy_couple, rate, change,
        lag(change) OVER (PARTITION BY ccy_couple ORDER BY msg_offset) AS previous_change
    FROM valid_messages
    QUALIFY change IS DISTINCT FROM previous_change
),

live_view AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset) AS view_position
    FROM (
        SELECT ccy_couple, rate, change, msg_offset
        FROM accepted_messages
        QUALIFY row_number() OVER (PARTITION BY ccy_couple ORDER BY msg_offset DESC) = 1
    )
)
