SELECT store, path, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units
FROM observations o ANTI JOIN data_pointers USING (store, path)
WHERE NOT EXISTS (
    SELECT 1 FROM draft_changes c
    WHERE c.store = o.store AND operation IN ('ADD', 'CHANGE')
        AND o.path IN (name || '__DRAFT', name || '__DRAFT.parquet'))
GROUP BY ALL
