SELECT store, name, unit_id, value, start_epoch_days
FROM current_rows
WHERE start_epoch_days IS NULL
    OR 17532 BETWEEN start_epoch_days AND coalesce(stop_epoch_days, 17532)
QUALIFY row_number() OVER (PARTITION BY store, name, unit_id
    ORDER BY start_epoch_days DESC NULLS LAST, value DESC NULLS LAST) = 1
