SELECT store, name, origin, a.measure_variable.label AS measure_label, a.population_description,
    (a.temporality, a.language_code, a.sensitivity_level, a.population_description,
        a.subject_fields, a.temporal_coverage, a.measure_variable, a.identifier_variables,
        a.attribute_variables, a.temporal_status_dates, a.temporal_end)
    IS DISTINCT FROM
    (b.temporality, b.language_code, b.sensitivity_level, b.population_description,
        b.subject_fields, b.temporal_coverage, b.measure_variable, b.identifier_variables,
        b.attribute_variables, b.temporal_status_dates, b.temporal_end) AS repaired
FROM (
    SELECT *, 'release' AS origin FROM current_entries ANTI JOIN draft_changes USING (store, name)
    UNION ALL BY NAME
    SELECT *, 'draft' AS origin FROM draft_entries
    SEMI JOIN (SELECT * FROM draft_changes WHERE operation != 'REMOVE') USING (store, name)
) a
LEFT JOIN draft_entries b USING (store, name)
WHERE store NOT IN (SELECT store FROM audit_drafts WHERE problem = 'entry_missing')
