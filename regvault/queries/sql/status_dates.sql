SELECT delivery_id, start_day AS status_day,
    (row_number() OVER (PARTITION BY delivery_id ORDER BY start_day))::INT AS pos,
    count(*) AS n_lines
FROM sound_lines WHERE temporality = 'STATUS' GROUP BY delivery_id, start_day
