SELECT delivery_id, code AS value, count(*) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT *, value AS code FROM sound_lines WHERE coded)
ANTI JOIN listed_codes USING (delivery_id, code)
ANTI JOIN listed_sentinels USING (delivery_id, code)
GROUP BY delivery_id, code
