WITH judged AS (
    SELECT job_id, store, turn, next_version, update_type, n_staying,
        len([c FOR c IN manifest IF c.release_status IS DISTINCT FROM 'DRAFT']) AS n_approved,
        CASE WHEN job_id IN (SELECT job_id FROM check_job_parameters) THEN 'invalid'
            WHEN job_id IN (SELECT job_id FROM manifest_diff) THEN 'manifest_mismatch'
            WHEN coalesce(n_pending, 0) = 0 THEN 'nothing_pending'
            WHEN store IN (SELECT store FROM audit_drafts WHERE blocks_release) THEN 'incomplete'
            ELSE 'completed' END AS alone
    FROM waiting_jobs LEFT JOIN plan_release USING (store) WHERE operation = 'BUMP'
), in_order AS (
    SELECT *, CASE WHEN alone != 'invalid'
            AND turn > min(turn) FILTER (alone = 'completed') OVER (PARTITION BY store)
        THEN CASE WHEN n_approved > 0 THEN 'manifest_mismatch' ELSE 'nothing_pending' END
        ELSE alone END AS outcome
    FROM judged
)
SELECT job_id, store, outcome, next_version AS version, update_type,
    (SELECT count(*) FROM draft_changes x
        WHERE x.store = j.store AND release_status = 'PENDING_RELEASE') AS n_released,
    (SELECT count(*) FROM draft_changes x WHERE x.store = j.store AND operation = 'REMOVE')
        AS n_deleted,
    (SELECT count(*) FROM release_catalog x WHERE x.store = j.store) AS n_entries,
    (SELECT count(*) FROM release_pointers x WHERE x.store = j.store) AS n_pointers,
    n_staying AS n_staged
FROM in_order j WHERE outcome = 'completed'
UNION ALL BY NAME
SELECT job_id, store, outcome FROM in_order WHERE outcome != 'completed'
