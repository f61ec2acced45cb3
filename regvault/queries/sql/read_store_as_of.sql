SELECT store, version, name, unit_id, value, start_epoch_days, stop_epoch_days
FROM (
    SELECT * FROM versions WHERE release_time <= 1704067200
    QUALIFY place = max(place) OVER (PARTITION BY store)
)
JOIN data_pointers USING (store, major, minor) JOIN observations USING (store, path)
