SELECT delivery_id, line_no, unit_id, CASE WHEN parsed_as IS NULL THEN value END AS value_text,
    value_long, value_double, start_day::SMALLINT AS start_epoch_days,
    stop_day::SMALLINT AS stop_epoch_days,
    CASE WHEN temporality IN ('STATUS', 'ACCUMULATED') THEN left(start, 4) END AS start_year
FROM sound_lines
