SELECT job_id, store, operation, target, status AS old_status,
    CASE action WHEN 'undo_staging' THEN 'built' WHEN 'retry' THEN 'queued'
        WHEN 'needs_operator' THEN status ELSE 'failed' END AS new_status,
    action
FROM (
    SELECT DISTINCT *,
        CASE WHEN operation IN ('ADD', 'CHANGE', 'PATCH_METADATA')
                THEN CASE WHEN status = 'importing' THEN 'undo_staging' ELSE 'discard_build' END
            WHEN operation IN ('SET_STATUS', 'DELETE_DRAFT', 'REMOVE', 'ROLLBACK_REMOVE')
                THEN 'retry'
            WHEN operation = 'BUMP' AND manifest IS NOT NULL THEN 'undo_release'
            WHEN operation = 'GENERATE_RSA_KEYS' THEN 'discard_key'
            ELSE 'needs_operator' END AS action
    FROM jobs WHERE status NOT IN ('queued', 'built', 'completed', 'failed')
)
