WITH judged AS (
    SELECT job_id, turn, j.store, target, j.delivery_id,
        CASE WHEN d.delivery_id IS NULL THEN 'no_delivery'
            WHEN d.delivery_id IN (SELECT delivery_id FROM check_descriptors) THEN 'build_failed'
            WHEN s.status IS DISTINCT FROM 'RELEASED' OR e.name IS NULL THEN 'wrong_status'
            WHEN d.delivery_id IN (SELECT delivery_id FROM check_patches) THEN 'illegal_change'
            ELSE 'completed' END AS alone,
        e.temporal_coverage.start AS coverage_start
    FROM waiting_jobs j
    LEFT JOIN deliveries d ON d.delivery_id = j.delivery_id AND d.store = j.store
        AND d.dataset = target AND d.kind = 'metadata'
    LEFT JOIN dataset_status s ON s.store = j.store AND s.name = target
    LEFT JOIN current_entries e ON e.store = j.store AND e.name = target
    WHERE operation = 'PATCH_METADATA'
), in_order AS (
    SELECT *, CASE WHEN alone IN ('completed', 'illegal_change')
        AND turn > min(turn) FILTER (alone = 'completed') OVER (PARTITION BY store, target)
        THEN 'wrong_status' ELSE alone END AS outcome
    FROM judged
)
SELECT job_id, store, target, outcome,
    CASE WHEN outcome = 'completed' THEN 'DRAFT' END AS release_status,
    b.description, b.measure_label, n.population_description,
    CASE WHEN outcome = 'completed' THEN j.coverage_start END AS coverage_start
FROM in_order j
LEFT JOIN build_metadata b ON b.delivery_id = j.delivery_id AND outcome = 'completed'
LEFT JOIN normalize_descriptors n ON n.delivery_id = b.delivery_id
