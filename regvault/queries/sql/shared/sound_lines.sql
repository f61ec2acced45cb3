-- The lines of plain deliveries that break no rule.
SELECT * FROM typed_lines ANTI JOIN check_rows USING (delivery_id, line_no)
