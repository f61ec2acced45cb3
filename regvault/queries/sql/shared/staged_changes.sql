-- Each staged change with its draft file and whether it has a draft entry.
SELECT c.*, c.release_status != 'DRAFT' AS is_pending, e.name IS NOT NULL AS has_entry,
    coalesce(by_year.path, flat.path) AS path, coalesce(by_year.n_rows, flat.n_rows) AS n_rows
FROM draft_changes c
LEFT JOIN draft_entries e ON e.store = c.store AND e.name = c.name
LEFT JOIN file_sizes by_year ON by_year.store = c.store AND by_year.path = c.name || '__DRAFT'
LEFT JOIN file_sizes flat ON flat.store = c.store AND flat.path = c.name || '__DRAFT.parquet'
