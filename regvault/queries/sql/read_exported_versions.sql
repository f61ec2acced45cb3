WITH left_out AS (
    SELECT store, name, version, 'ok' AS status
    FROM versions
    JOIN data_pointers USING (store, major, minor)
    JOIN refused_files USING (store, path)
)
SELECT * FROM read_dataset_version ANTI JOIN left_out USING (store, name, version, status)
UNION ALL BY NAME
SELECT DISTINCT store, name, version, 'no_file' AS status
FROM read_dataset_version SEMI JOIN left_out USING (store, name, version, status)
