WITH requests AS (
    SELECT job_id, store, manifest FROM waiting_jobs
    WHERE operation = 'BUMP' AND manifest IS NOT NULL
)
SELECT job_id, name, description, operation, release_status,
    count(*) FILTER (approved) AS n_manifest, count(*) FILTER (NOT approved) AS n_pending
FROM (
    SELECT job_id, true AS approved, unnest(manifest, recursive := true) FROM requests
    UNION ALL BY NAME
    SELECT job_id, false AS approved, c.* FROM requests JOIN draft_changes c USING (store)
)
WHERE release_status IS DISTINCT FROM 'DRAFT'
GROUP BY job_id, name, description, operation, release_status HAVING n_manifest != n_pending
