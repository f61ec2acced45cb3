WITH needed AS (
    SELECT store, unnest(['datastore_versions.json', 'draft_version.json',
        'metadata_all__DRAFT.json']) AS file_name
    FROM store_files
    UNION
    SELECT store, unnest([
        regexp_replace(version, '(\d+)\.(\d+)\.(\d+)\.0', 'metadata_all__\1_\2_\3.json'),
        regexp_replace(version, '(\d+)\.(\d+)\.(\d+)\.0', 'data_versions__\1_\2.json')])
    FROM read_ledger_files
    WHERE file_name = 'datastore_versions.json' AND regexp_full_match(version, '(\d+\.){3}0')
), verdicts AS (
    SELECT store, count(*) - count(f.body) AS n_missing,
        count(f.body) - count(r.body) AS n_unreadable,
        CASE WHEN store IN (SELECT store FROM store_files WHERE starts_with(file_name, 'tmp/'))
            THEN 'interrupted' WHEN count(r.body) < count(*) THEN 'incomplete'
            ELSE 'imported' END AS status
    FROM needed
    LEFT JOIN store_files f USING (store, file_name)
    LEFT JOIN readable_files r USING (store, file_name)
    GROUP BY store
), items AS (
    SELECT store, file_name, version_pos, change_pos, version FROM read_ledger_files
    UNION ALL BY NAME SELECT store, file_name, 1 AS entry FROM read_catalog_files
    UNION ALL BY NAME SELECT store, file_name, 1 AS pointer FROM read_pointer_files
    UNION ALL BY NAME SELECT store, file_name, label FROM read_store_info
), contents AS (
    SELECT store, 'imported' AS status,
        max(label) FILTER (file_name = 'metadata_all__DRAFT.json') AS label,
        arg_max(version, try_cast(split(version, '.') AS BIGINT[]))
            FILTER (file_name = 'datastore_versions.json') AS latest_version,
        count(DISTINCT version_pos) FILTER (file_name = 'datastore_versions.json') AS n_releases,
        count(*) FILTER (change_pos > 0 AND file_name = 'datastore_versions.json') AS n_changes,
        count(*) FILTER (change_pos > 0 AND file_name = 'draft_version.json') AS n_staged,
        count(entry) AS n_entries, count(pointer) AS n_pointers
    FROM items JOIN needed USING (store, file_name)
    GROUP BY store
)
SELECT store, status, n_missing, n_unreadable, contents.* EXCLUDE (store, status)
FROM verdicts LEFT JOIN contents USING (store, status)
