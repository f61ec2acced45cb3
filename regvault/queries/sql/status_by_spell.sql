WITH described AS (
    SELECT r.*, temporality, unit_type
    FROM current_rows r JOIN current_entries USING (store, name)
    WHERE coded AND value IS NOT NULL
)
SELECT store, s.name AS status_name, e.name AS event_name, s.start_epoch_days AS status_day,
    s.value AS status_value, e.value AS event_value, count(DISTINCT unit_id) AS n_units
FROM described s JOIN described e USING (store, unit_type, unit_id)
WHERE s.temporality = 'STATUS' AND e.temporality = 'EVENT'
    AND e.start_epoch_days <= s.start_epoch_days
    AND (e.stop_epoch_days IS NULL OR e.stop_epoch_days >= s.start_epoch_days)
GROUP BY ALL
