SELECT delivery_id, line_no, coalesce(unit_pseudonym::VARCHAR, unit_id) AS unit_id, value_id_type,
    value_pseudonym AS linked_id
FROM mapped_lines WHERE action IN ('both', 'value')
