SELECT delivery_id, line_no, coalesce(unit_pseudonym::VARCHAR, unit_id) AS unit_id,
    coalesce(value_pseudonym::VARCHAR, value) AS value,
    start_day::SMALLINT AS start_epoch_days, stop_day::SMALLINT AS stop_epoch_days
FROM mapped_lines WHERE action != 'unregistered'
