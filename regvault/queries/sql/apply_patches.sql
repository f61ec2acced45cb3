SELECT delivery_id, period_no, n.population_description, n.subject_fields, n.end_description,
    n.successors, v.label AS measure_label, v.key_label, v.description,
    CASE WHEN v.key_type IS NULL AND NOT t.coded THEN dd.domain_description
        ELSE p.value_domain.description END AS domain_description,
    CASE WHEN v.key_type IS NULL AND NOT t.coded THEN dd.unit_of_measure
        ELSE p.value_domain.unit_of_measure END AS unit_of_measure,
    p.valid_period.start AS start_day, p.valid_period.stop AS stop_day,
    e.temporal_coverage.start AS coverage_start, e.temporal_coverage.stop AS coverage_stop,
    e.identifier_variables[1].label AS identifier_label
FROM patch_targets t
JOIN patched_periods USING (delivery_id)
JOIN normalize_descriptors n USING (delivery_id)
JOIN (SELECT * FROM normalize_variables WHERE role = 'Measure') v USING (delivery_id)
LEFT JOIN described_domains dd USING (delivery_id)
ANTI JOIN check_patches USING (delivery_id)
