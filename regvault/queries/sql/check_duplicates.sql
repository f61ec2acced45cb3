SELECT delivery_id, min(line_no) AS first_line_no, unit_id, start, count(*) AS n_lines,
    max(line_no) AS last_line_no
FROM sound_lines WHERE temporality IN ('FIXED', 'STATUS')
GROUP BY delivery_id, unit_id, start HAVING count(*) > 1
