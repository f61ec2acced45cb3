WITH undone AS (
    SELECT * FROM versions v
    WHERE is_latest AND EXISTS (
        SELECT 1 FROM jobs j
        WHERE j.store = v.store AND operation = 'BUMP' AND bump_to_version = version
            AND status NOT IN ('queued', 'built', 'completed', 'failed'))
)
SELECT c.store, c.name, operation, c.description,
    CASE WHEN operation = 'REMOVE' THEN 'PENDING_DELETE' ELSE 'PENDING_RELEASE' END
        AS release_status,
    u.version AS undone_version, r.version AS restored_version,
    CASE WHEN operation NOT IN ('ADD', 'CHANGE') THEN NULL
        WHEN by_year.path IS NOT NULL THEN c.name || '__DRAFT'
        WHEN flat.path IS NOT NULL THEN c.name || '__DRAFT.parquet' END AS draft_path,
    p.path AS released_path
FROM released_changes c
JOIN undone u ON u.store = c.store AND u.place = c.place
LEFT JOIN versions r ON r.store = c.store AND r.place = c.place - 1
LEFT JOIN data_pointers p
    ON p.store = c.store AND p.major = r.major AND p.minor = r.minor AND p.name = c.name
LEFT JOIN file_sizes by_year
    ON by_year.store = c.store AND by_year.path = concat(c.name, '__', u.major, '_', u.minor)
LEFT JOIN file_sizes flat
    ON flat.store = c.store AND flat.path = concat(c.name, '__', u.major, '_', u.minor, '.parquet')
