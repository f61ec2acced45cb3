SELECT delivery_id, dataset AS name,
    CASE WHEN built.temporality IS NULL THEN 'failed' ELSE 'built' END AS status,
    built.* EXCLUDE (delivery_id), NULL::INT AS coverage_start, NULL::INT AS coverage_stop
FROM deliveries
LEFT JOIN (
    SELECT delivery_id, revision AS description, temporality, label AS measure_label,
        data_type AS measure_type, len(d.identifierVariables)::INT AS n_identifiers,
        (SELECT count(*) FROM select_attributes a WHERE a.delivery_id = v.delivery_id)::INT
            AS n_attributes,
        (SELECT greatest(count(*), 1) FROM code_list_periods c
            WHERE c.delivery_id = v.delivery_id)::INT AS n_periods
    FROM valid_descriptors v JOIN normalize_variables USING (delivery_id) WHERE role = 'Measure'
) built USING (delivery_id)
WHERE kind = 'metadata'
