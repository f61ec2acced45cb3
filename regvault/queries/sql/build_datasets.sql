SELECT delivery_id,
    dataset || CASE WHEN temporality IN ('STATUS', 'ACCUMULATED') THEN '__DRAFT'
        ELSE '__DRAFT.parquet' END AS path,
    published_id AS unit_id,
    CASE WHEN value_id_type IS NULL THEN o.value_text END AS value_text,
    coalesce(value_pseudonym, o.value_long) AS value_long,
    o.value_double, start_epoch_days, stop_epoch_days, start_year
FROM built_lines JOIN to_observations o USING (delivery_id, line_no)
