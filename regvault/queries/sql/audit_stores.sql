WITH live AS (
    SELECT v.store, v.version, name
    FROM versions v JOIN released_changes c ON c.store = v.store AND c.place <= v.place
    GROUP BY v.store, v.version, name HAVING arg_max(release_status, c.place) = 'RELEASED'
), entries AS (
    SELECT store, version, name
    FROM versions JOIN catalog_entries USING (store, major, minor, patch)
), pointers AS (
    SELECT store, version, name, path FROM versions JOIN data_pointers USING (store, major, minor)
)
SELECT *, 'entry_missing' AS problem FROM live ANTI JOIN entries USING (store, version, name)
UNION ALL SELECT *, 'entry_stale' FROM entries ANTI JOIN live USING (store, version, name)
UNION ALL SELECT *, 'pointer_missing' FROM live ANTI JOIN pointers USING (store, version, name)
UNION ALL SELECT store, version, name, 'pointer_stale'
    FROM pointers ANTI JOIN live USING (store, version, name)
UNION ALL SELECT store, version, name, 'file_missing'
    FROM pointers ANTI JOIN file_sizes USING (store, path)
