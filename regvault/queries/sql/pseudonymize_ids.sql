SELECT delivery_id, line_no, unit_pseudonym AS pseudonym,
    CASE WHEN unit_id_type IS NULL THEN unit_id END AS plain_id,
    start_day::SMALLINT AS start_epoch_days, stop_day::SMALLINT AS stop_epoch_days
FROM mapped_lines WHERE action != 'unregistered'
