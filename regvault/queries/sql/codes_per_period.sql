SELECT delivery_id, period_no,
    (row_number() OVER (PARTITION BY delivery_id, period_no ORDER BY is_missing, place))::INT
        AS pos,
    start_day, code, category, is_missing
FROM (
    SELECT delivery_id, period_no, start_day, code, category, pos AS place, false AS is_missing
    FROM code_list_periods JOIN listed_codes USING (delivery_id)
    WHERE first_day <= start_day AND (is_open OR last_day >= stop_day)
    UNION ALL
    SELECT delivery_id, period_no, start_day, code, category, pos, true
    FROM code_list_periods JOIN listed_sentinels USING (delivery_id)
)
