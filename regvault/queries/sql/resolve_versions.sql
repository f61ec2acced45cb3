SELECT store, version, name, path, coalesce(n_rows, 0) AS n_rows
FROM versions JOIN catalog_entries USING (store, major, minor, patch)
LEFT JOIN data_pointers USING (store, major, minor, name)
LEFT JOIN file_sizes USING (store, path)
