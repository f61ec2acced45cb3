SELECT delivery_id, coverage_start AS start_day, coverage_stop AS stop_day,
    coalesce([t.value FOR t IN m.description IF t.languageCode = 'no'][1], 'N/A') AS description,
    coalesce(u.domain_description,
        [t.value FOR t IN m.valueDomain.description IF t.languageCode = 'no'][1])
        AS domain_description,
    coalesce(CASE WHEN m.unitType IS NULL THEN
        [t.value FOR t IN m.valueDomain.measurementUnitDescription IF t.languageCode = 'no'][1]
    END, 'N/A') AS unit_of_measure
FROM valid_descriptors
LEFT JOIN temporal_coverage USING (delivery_id)
LEFT JOIN registered_units u ON u.unit_type = m.unitType
WHERE kind != 'sealed' AND NOT coded
