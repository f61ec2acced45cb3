WITH codes AS (
    SELECT * FROM listed_codes SEMI JOIN valid_descriptors USING (delivery_id)
), periods AS (
    SELECT delivery_id, (row_number() OVER in_time)::INT AS period_no, start_day,
        lead(start_day) OVER in_time - 1 AS stop_day
    FROM (
        SELECT delivery_id, first_day AS start_day FROM codes
        UNION SELECT delivery_id, last_day + 1 FROM codes WHERE NOT is_open)
    WINDOW in_time AS (PARTITION BY delivery_id ORDER BY start_day)
)
SELECT *,
    (SELECT count(*) FROM codes c WHERE c.delivery_id = p.delivery_id
        AND first_day <= start_day AND (is_open OR last_day >= stop_day))::INT AS n_codes,
    (SELECT coalesce(string_agg(code, '|' ORDER BY pos), '') FROM listed_sentinels s
        WHERE s.delivery_id = p.delivery_id) AS missing_values
FROM periods p
WHERE stop_day IS NOT NULL OR delivery_id IN (SELECT delivery_id FROM codes WHERE is_open)
