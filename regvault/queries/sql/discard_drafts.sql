WITH judged AS (
    SELECT job_id, store, target, turn, c.operation, c.n_rows, e.measure_variable.label AS label,
        CASE WHEN c.operation IS NULL THEN 'not_staged'
            WHEN (c.operation = 'REMOVE') != (j.operation = 'ROLLBACK_REMOVE')
                THEN 'wrong_operation'
            WHEN c.operation != 'ADD' AND e.name IS NULL THEN 'no_released_entry'
            ELSE 'completed' END AS alone
    FROM waiting_jobs j
    LEFT JOIN staged_changes c USING (store, name)
    LEFT JOIN current_entries e USING (store, name)
    WHERE j.operation IN ('DELETE_DRAFT', 'ROLLBACK_REMOVE')
), in_order AS (
    SELECT *,
        CASE WHEN turn > min(turn) FILTER (alone = 'completed') OVER (PARTITION BY store, target)
            THEN 'not_staged' ELSE alone END AS outcome
    FROM judged
)
SELECT job_id, store, target, outcome,
    CASE WHEN outcome = 'completed' THEN operation END AS discarded_operation,
    CASE WHEN discarded_operation != 'ADD' THEN label END AS restored_label,
    CASE WHEN discarded_operation IN ('ADD', 'CHANGE') THEN coalesce(n_rows, 0)
        WHEN outcome = 'completed' THEN 0 END AS rows_deleted
FROM in_order
