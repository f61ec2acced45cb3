WITH judged AS (
    SELECT j.*, c.operation AS old_operation, c.release_status AS old_status,
        c.description AS old_description, e.name IS NOT NULL AS had_entry,
        CASE WHEN j.description IS NULL THEN 'invalid'
            WHEN c.operation = 'REMOVE' THEN 'unchanged'
            WHEN s.status IS DISTINCT FROM 'RELEASED' THEN 'wrong_status'
            WHEN count(j.description) OVER (PARTITION BY store, name ORDER BY turn) = 1
                THEN 'completed'
            ELSE 'unchanged' END AS outcome
    FROM (SELECT * FROM waiting_jobs WHERE operation = 'REMOVE') j
    LEFT JOIN draft_changes c USING (store, name)
    LEFT JOIN dataset_status s USING (store, name)
    LEFT JOIN draft_entries e USING (store, name)
), since AS (
    SELECT *, max(description) FILTER (outcome = 'completed') OVER so_far AS new_description,
        bool_or(outcome IN ('completed', 'unchanged')) OVER so_far AS is_removed
    FROM judged WINDOW so_far AS (PARTITION BY store, name ORDER BY turn)
)
SELECT job_id, store, target, outcome,
    CASE WHEN is_removed THEN 'REMOVE' ELSE old_operation END AS staged_operation,
    CASE WHEN is_removed THEN 'PENDING_DELETE' ELSE old_status END AS release_status,
    coalesce(new_description, old_description) AS description,
    had_entry AND NOT is_removed AS in_draft_catalog
FROM since
