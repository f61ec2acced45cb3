SELECT delivery_id, count(*) AS n_lines, least(min(start_day), min(stop_day)) AS coverage_start,
    greatest(max(start_day), max(stop_day)) AS coverage_stop
FROM sound_lines GROUP BY delivery_id
