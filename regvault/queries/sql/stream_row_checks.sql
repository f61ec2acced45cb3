SELECT delivery_id, count(DISTINCT line_no) AS n_lines,
    count(DISTINCT line_no) FILTER (rule IS NOT NULL) AS n_bad_lines,
    min(line_no) FILTER (rule IS NOT NULL) AS first_bad_line_no
FROM typed_lines LEFT JOIN check_rows USING (delivery_id, line_no) GROUP BY delivery_id
