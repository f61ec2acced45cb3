WITH drafts AS (
    SELECT store, count(*) FILTER (release_status != 'DRAFT') AS pending,
        count(*) FILTER (release_status = 'DRAFT') AS staying,
        list(operation) FILTER (release_status != 'DRAFT') AS operations
    FROM draft_changes GROUP BY store
)
SELECT store, version AS latest_version, coalesce(pending, 0) AS n_pending,
    coalesce(staying, 0) AS n_staying,
    CASE WHEN n_pending = 0 THEN NULL
        WHEN version IS NULL OR list_has_any(operations, ['CHANGE', 'REMOVE']) THEN 'MAJOR'
        WHEN list_contains(operations, 'ADD') THEN 'MINOR' ELSE 'PATCH' END AS update_type,
    CASE update_type WHEN 'MAJOR' THEN concat_ws('.', coalesce(major, 0) + 1, 0, 0, 0)
        WHEN 'MINOR' THEN concat_ws('.', major, minor + 1, 0, 0)
        WHEN 'PATCH' THEN concat_ws('.', major, minor, patch + 1, 0) END AS next_version
FROM (SELECT store, version, major, minor, patch FROM versions WHERE is_latest)
FULL JOIN drafts USING (store)
