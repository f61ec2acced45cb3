WITH described AS (
    SELECT r.*, temporality, unit_type, linked_type
    FROM current_rows r JOIN current_entries USING (store, name)
)
SELECT l.store, l.name AS link_name, t.name AS target_name, l.unit_id, l.start_epoch_days,
    l.stop_epoch_days, t.unit_id AS linked_id, t.value AS target_value
FROM described l
JOIN described t ON t.store = l.store AND t.unit_type = l.linked_type
    AND t.unit_id::VARCHAR = l.value
WHERE t.temporality = 'FIXED'
