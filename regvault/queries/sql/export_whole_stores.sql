WITH documents AS (
    SELECT store, 'datastore_versions.json' AS file_name, count(major) AS n_items
    FROM plan_release LEFT JOIN releases USING (store) GROUP BY store
    UNION ALL
    SELECT store, 'draft_version.json', count(name)
    FROM plan_release LEFT JOIN draft_changes USING (store) GROUP BY store
    UNION ALL
    SELECT store, format('data_versions__{}_{}.json', major, minor), count(*)
    FROM data_pointers GROUP BY ALL
    UNION ALL
    SELECT store,
        replace(format('metadata_all__{}_{}_{}.json', major, minor, patch), '__0_0_0', '__DRAFT'),
        count(*)
    FROM catalog_entries GROUP BY ALL
), wanted AS (
    SELECT store, name, path, sum(n)::BIGINT AS n_pointers
    FROM (
        SELECT store, name, path, 1 AS n FROM data_pointers
        UNION ALL
        SELECT store, name, path, 0 FROM staged_changes
        WHERE operation IN ('ADD', 'CHANGE') AND path IS NOT NULL
    )
    GROUP BY ALL
), written AS (
    SELECT store, path, count(*) AS n_items, count(DISTINCT unit_id) AS n_units
    FROM observations ANTI JOIN refused_files USING (store, path) GROUP BY ALL
)
SELECT store, 'datastore' AS folder, file_name, 'written' AS status, n_items,
    NULL::BIGINT AS n_units, NULL::BIGINT AS n_pointers
FROM documents
UNION ALL
SELECT store, 'data/' || name, path,
    CASE WHEN n_rows IS NULL THEN 'lost' WHEN n_items IS NULL THEN 'refused' ELSE 'written' END,
    n_items, n_units, n_pointers
FROM wanted LEFT JOIN file_sizes USING (store, path) LEFT JOIN written USING (store, path)
