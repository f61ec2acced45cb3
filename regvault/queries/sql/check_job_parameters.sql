SELECT job_id, 'operation' AS rule FROM jobs
    WHERE operation NOT IN ('ADD', 'CHANGE', 'PATCH_METADATA', 'REMOVE', 'SET_STATUS',
        'DELETE_DRAFT', 'ROLLBACK_REMOVE', 'BUMP', 'DELETE_ARCHIVE', 'GENERATE_RSA_KEYS')
UNION SELECT job_id, 'release_status' FROM jobs
    WHERE operation = 'SET_STATUS' AND release_status IS NULL
UNION SELECT job_id, 'release_status' FROM jobs
    WHERE release_status NOT IN ('DRAFT', 'PENDING_RELEASE', 'PENDING_DELETE')
UNION SELECT job_id, 'description' FROM jobs
    WHERE operation IN ('REMOVE', 'BUMP') AND description IS NULL
UNION SELECT job_id, 'manifest' FROM jobs WHERE operation = 'BUMP' AND manifest IS NULL
UNION SELECT job_id, 'versions' FROM jobs
    WHERE operation = 'BUMP' AND (bump_from_version IS NULL OR bump_to_version IS NULL)
UNION SELECT job_id, 'target' FROM jobs WHERE operation = 'BUMP' AND target != 'DATASTORE'
