SELECT store, name, version, status, CASE WHEN status = 'ok' THEN kind END AS data_type,
    unit_id::VARCHAR AS unit_id,
    CASE WHEN as_long IS NULL AND as_double IS NULL THEN value END AS value_text,
    as_long AS value_long, as_double AS value_double, start_epoch_days, stop_epoch_days
FROM (
    SELECT *, measure_variable.data_type AS kind,
        CASE WHEN kind IS NULL THEN 'no_entry' WHEN unit_id IS NULL THEN 'no_file' ELSE 'ok' END
            AS status,
        CASE WHEN kind IN ('Long', 'Instant') AND regexp_full_match(value, '[+-]?\d+')
            THEN try_cast(value AS BIGINT) END AS as_long,
        CASE WHEN kind = 'Double' AND regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS as_double
    FROM (SELECT store, major, minor, patch, version, unnest(updates).name AS name FROM versions)
    LEFT JOIN catalog_entries USING (store, major, minor, patch, name)
    LEFT JOIN data_pointers USING (store, major, minor, name)
    LEFT JOIN (SELECT * RENAME (store AS file_store, path AS file_path) FROM observations) o
        ON file_store = store AND file_path = CASE WHEN temporality IS NOT NULL THEN path END
)
