SELECT store, name, operation, release_status, 'entry_missing' AS problem, true AS blocks_release
FROM staged_changes WHERE operation != 'REMOVE' AND NOT has_entry
UNION ALL
SELECT store, name, operation, release_status, 'file_missing', is_pending
FROM staged_changes WHERE operation IN ('ADD', 'CHANGE') AND path IS NULL
