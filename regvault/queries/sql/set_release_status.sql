WITH requests AS (
    SELECT job_id, store, target, turn, j.release_status AS wanted, c.release_status AS at_first,
        CASE WHEN (c.operation = 'REMOVE' AND wanted = 'PENDING_DELETE')
            OR (c.operation != 'REMOVE' AND wanted IN ('DRAFT', 'PENDING_RELEASE'))
            THEN wanted END AS granted
    FROM waiting_jobs j LEFT JOIN draft_changes c USING (store, name)
    WHERE j.operation = 'SET_STATUS'
), in_order AS (
    SELECT *, coalesce(lag(granted IGNORE NULLS) OVER (PARTITION BY store, target ORDER BY turn),
        at_first) AS status_before
    FROM requests
)
SELECT job_id, store, target,
    CASE WHEN coalesce(wanted, '') NOT IN ('DRAFT', 'PENDING_RELEASE', 'PENDING_DELETE')
            THEN 'invalid'
        WHEN at_first IS NULL THEN 'not_staged' WHEN wanted = status_before THEN 'unchanged'
        WHEN granted IS NULL THEN 'illegal' ELSE 'completed' END AS outcome,
    status_before, coalesce(granted, status_before) AS status_after
FROM in_order
