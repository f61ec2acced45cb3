SELECT store, path, n_rows, coalesce(n_pointers, 0) AS n_pointers,
    CASE WHEN (store, path) IN (SELECT (store, path) FROM current_pointers) THEN 'current'
        WHEN n_pointers > 0 THEN 'superseded'
        WHEN (store, path) IN (
            SELECT (store, path) FROM staged_changes WHERE operation IN ('ADD', 'CHANGE')
        ) THEN 'staged'
        ELSE 'unused' END AS use
FROM file_sizes
LEFT JOIN (SELECT store, path, count(*) AS n_pointers FROM data_pointers GROUP BY ALL)
    USING (store, path)
