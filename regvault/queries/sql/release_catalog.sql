WITH pending AS (SELECT * FROM staged_changes WHERE is_pending)
SELECT store, name, next_version AS version, origin, temporality, population_description,
    measure_variable.label AS measure_label, temporal_coverage.stop AS coverage_stop
FROM (
    SELECT *, 'release' AS origin FROM current_entries ANTI JOIN pending USING (store, name)
    UNION ALL BY NAME
    SELECT *, 'draft' AS origin FROM draft_entries
    SEMI JOIN (SELECT * FROM pending WHERE operation != 'REMOVE') USING (store, name)
)
JOIN plan_release USING (store)
WHERE n_pending > 0
    AND store NOT IN (SELECT store FROM pending WHERE operation != 'REMOVE' AND NOT has_entry)
