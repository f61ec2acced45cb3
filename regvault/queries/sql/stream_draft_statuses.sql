SELECT c.store, c.name, c.operation, coalesce(j.release_status, c.release_status) AS release_status,
    job_id
FROM draft_changes c
LEFT JOIN waiting_jobs j ON j.store = c.store AND j.target = c.name AND j.operation = 'SET_STATUS'
    AND CASE WHEN c.operation = 'REMOVE' THEN j.release_status = 'PENDING_DELETE'
        ELSE j.release_status IN ('DRAFT', 'PENDING_RELEASE') END
QUALIFY row_number() OVER (PARTITION BY c.store, c.name ORDER BY turn DESC) = 1
