-- The released periods p of the measure under each patch.
SELECT *,
    CASE WHEN p.value_domain.code_list IS NOT NULL AND p.value_domain.description IS NULL
            AND p.value_domain.unit_of_measure IS NULL THEN 'enumerated'
        WHEN p.value_domain.code_list IS NULL AND p.value_domain.missing_values IS NULL
            AND p.value_domain.description IS NOT NULL
            AND p.value_domain.unit_of_measure IS NOT NULL THEN 'described' END AS domain_kind
FROM (
    SELECT delivery_id, coded, unnest(e.measure_variable.represented_variables) AS p,
        generate_subscripts(e.measure_variable.represented_variables, 1)::INT AS period_no
    FROM patch_targets
)
