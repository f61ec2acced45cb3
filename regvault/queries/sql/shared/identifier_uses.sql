-- Each id and each keyed value of a sound line that needs a pseudonym.
SELECT delivery_id, store, line_no, unit_id_type AS id_type, unit_id AS identifier
FROM sound_lines JOIN pseudonym_plan USING (delivery_id) WHERE unit_id_type IS NOT NULL
UNION ALL
SELECT delivery_id, store, line_no, value_id_type, value
FROM sound_lines JOIN pseudonym_plan USING (delivery_id) WHERE value_id_type IS NOT NULL
