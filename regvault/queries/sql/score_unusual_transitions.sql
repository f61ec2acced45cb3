WITH replacements AS (
    SELECT delivery_id, store, dataset AS name FROM descriptors d
    WHERE kind = 'plain' AND temporality = 'STATUS' AND coded
        AND EXISTS (SELECT 1 FROM current_rows r WHERE r.store = d.store AND r.name = d.dataset)
), kept AS (
    SELECT delivery_id, 'delivered' AS side, unit_id, start_day, min(value) AS value
    FROM sound_lines SEMI JOIN replacements USING (delivery_id) GROUP BY ALL
    UNION ALL
    SELECT delivery_id, 'released', unit_id::VARCHAR, start_epoch_days, min(value)
    FROM current_rows JOIN replacements USING (store, name)
    WHERE start_epoch_days IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT delivery_id, side, from_value, to_value, count(*) AS n
    FROM (
        SELECT delivery_id, side, value AS from_value,
            lead(value) OVER (PARTITION BY delivery_id, side, unit_id ORDER BY start_day)
                AS to_value
        FROM kept)
    WHERE to_value IS NOT NULL GROUP BY ALL
)
SELECT delivery_id, from_value, to_value, d.n AS n_delivered, coalesce(r.n, 0) AS n_released,
    (n_released + 1) / (coalesce(n_from, 0) + coalesce(n_values, 0) + 1) AS probability
FROM (SELECT * FROM moves WHERE side = 'delivered') d
LEFT JOIN (SELECT * FROM moves WHERE side = 'released') r USING (delivery_id, from_value, to_value)
LEFT JOIN (
    SELECT delivery_id, from_value, sum(n) AS n_from FROM moves WHERE side = 'released' GROUP BY ALL
) USING (delivery_id, from_value)
LEFT JOIN (
    SELECT delivery_id, count(DISTINCT value) AS n_values FROM kept WHERE side = 'released'
    GROUP BY ALL
) USING (delivery_id)
