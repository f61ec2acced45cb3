WITH sides AS (
    SELECT delivery_id, published_id AS unit,
        coalesce(value_pseudonym::VARCHAR, value_long::VARCHAR, value) AS value,
        start_day, stop_day, 1 AS is_new, 0 AS is_old
    FROM built_lines
    UNION ALL
    SELECT delivery_id, unit_id::VARCHAR, value, start_epoch_days, stop_epoch_days, 0, 1
    FROM current_rows JOIN (SELECT DISTINCT delivery_id, store, dataset AS name FROM built_lines)
        USING (store, name)
), by_row AS (
    SELECT delivery_id, unit, sum(is_new) AS n_new, sum(is_old) AS n_old
    FROM sides GROUP BY delivery_id, unit, value, start_day, stop_day
), by_unit AS (
    SELECT delivery_id, sum(n_new) AS n_new, sum(n_old) AS n_old, sum(least(n_new, n_old)) AS kept
    FROM by_row GROUP BY delivery_id, unit
)
SELECT delivery_id, sum(kept)::BIGINT AS n_kept, sum(n_new - kept)::BIGINT AS n_added,
    sum(n_old - kept)::BIGINT AS n_dropped, count(*) FILTER (n_old = 0) AS n_new_units,
    count(*) FILTER (n_new = 0) AS n_lost_units
FROM by_unit GROUP BY delivery_id HAVING sum(n_old) > 0
