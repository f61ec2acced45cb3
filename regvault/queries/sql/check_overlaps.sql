SELECT delivery_id, line_no, unit_id, start_day, stop_day
FROM sound_lines WHERE temporality IN ('EVENT', 'ACCUMULATED')
QUALIFY start_day <= max(coalesce(stop_day, 99999)) OVER (
    PARTITION BY delivery_id, unit_id ORDER BY start_day, stop_day NULLS LAST, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
