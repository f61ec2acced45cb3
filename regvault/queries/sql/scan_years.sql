SELECT store, name, unit_id, value, start_epoch_days, start_year
FROM current_rows WHERE start_year IN ('2017', '2018')
