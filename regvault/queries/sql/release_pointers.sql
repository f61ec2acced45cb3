WITH pending AS (
    SELECT * FROM staged_changes WHERE is_pending AND operation != 'PATCH_METADATA'
), planned AS (
    SELECT store, split_part(next_version, '.', 1)::INT AS major,
        split_part(next_version, '.', 2)::INT AS minor
    FROM plan_release
    WHERE update_type IN ('MAJOR', 'MINOR')
        AND store NOT IN (SELECT store FROM pending WHERE operation != 'REMOVE' AND path IS NULL)
)
SELECT store, name, major, minor, path, false AS is_new
FROM current_pointers JOIN planned USING (store) ANTI JOIN pending USING (store, name)
UNION ALL
SELECT store, name, major, minor,
    concat(name, '__', major, '_', minor, if(path LIKE '%.parquet', '.parquet', '')), true
FROM pending JOIN planned USING (store) WHERE operation != 'REMOVE'
