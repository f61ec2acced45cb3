-- The sound lines of deliveries without unmapped identifiers, with their pseudonyms.
SELECT l.*, unit_id_type, value_id_type, action,
    u.pseudonym AS unit_pseudonym, v.pseudonym AS value_pseudonym
FROM sound_lines l
JOIN pseudonym_plan USING (delivery_id)
LEFT JOIN (SELECT DISTINCT * FROM pseudonyms) u
    ON u.id_type = unit_id_type AND u.identifier = unit_id
LEFT JOIN (SELECT DISTINCT * FROM pseudonyms) v
    ON v.id_type = value_id_type AND v.identifier = value
WHERE delivery_id NOT IN (SELECT delivery_id FROM unmapped_ids)
