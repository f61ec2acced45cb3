SELECT delivery_id, dataset AS name, 'no' AS language_code, temporality,
    d.sensitivityLevel AS sensitivity_level,
    [t.value FOR t IN d.populationDescription IF t.languageCode = 'no'][1]
        AS population_description,
    coalesce(array_to_string(
        [[t.value FOR t IN s IF t.languageCode = 'no'][1] FOR s IN d.subjectFields], '|'), '')
        AS subject_fields,
    coverage_start, coverage_stop, status_days,
    [t.value FOR t IN d.dataRevision.temporalEnd.description IF t.languageCode = 'no'][1]
        AS end_description,
    CASE WHEN len(d.dataRevision.temporalEnd.successors) > 0
        THEN array_to_string(d.dataRevision.temporalEnd.successors, '|') END AS successors
FROM valid_descriptors
LEFT JOIN temporal_coverage USING (delivery_id)
LEFT JOIN (
    SELECT delivery_id, string_agg(status_day, '|' ORDER BY pos) AS status_days
    FROM status_dates GROUP BY ALL
) USING (delivery_id)
WHERE kind != 'sealed'
