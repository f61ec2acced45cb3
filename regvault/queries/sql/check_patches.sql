WITH pairs AS (
    SELECT delivery_id, e, e.measure_variable AS was, n.temporality, n.sensitivity_level, v.name,
        v.key_type, v.data_type, v.format, i.key_type AS unit_type,
        (SELECT count(*) FROM select_attributes a WHERE a.delivery_id = t.delivery_id)
            AS n_attributes,
        (SELECT greatest(count(*), 1) FROM code_list_periods c WHERE c.delivery_id = t.delivery_id)
            AS n_periods
    FROM patch_targets t
    JOIN normalize_descriptors n USING (delivery_id)
    JOIN (SELECT * FROM normalize_variables WHERE role = 'Measure') v USING (delivery_id)
    JOIN (SELECT * FROM normalize_variables WHERE role = 'Identifier' AND pos = 1) i
        USING (delivery_id)
), unkeyed AS (
    SELECT * FROM pairs WHERE key_type IS NULL AND was.key_type IS NULL
), paired AS (
    SELECT * FROM patched_periods WHERE delivery_id IN (
        SELECT delivery_id FROM unkeyed WHERE n_periods = len(was.represented_variables))
), lists AS (
    SELECT *,
        coalesce((SELECT list(code ORDER BY pos) FROM listed_sentinels s
            WHERE s.delivery_id = paired.delivery_id), []) AS sentinels,
        coalesce((SELECT list(code ORDER BY code) FROM codes_per_period c
            WHERE c.delivery_id = paired.delivery_id AND c.period_no = paired.period_no), [])
            AS codes
    FROM paired JOIN code_list_periods USING (delivery_id, period_no)
    WHERE domain_kind = 'enumerated'
)
SELECT delivery_id, 'temporality' AS rule FROM pairs
    WHERE temporality != e.temporality OR e.language_code != 'no'
UNION SELECT delivery_id, 'attributes' FROM pairs WHERE n_attributes != len(e.attribute_variables)
UNION SELECT delivery_id, 'sensitivity' FROM pairs WHERE sensitivity_level != e.sensitivity_level
UNION SELECT delivery_id, 'identifier' FROM pairs WHERE unit_type != e.unit_type
UNION SELECT delivery_id, 'key_type' FROM pairs WHERE key_type IS DISTINCT FROM was.key_type.name
UNION SELECT delivery_id, 'measure' FROM pairs
    WHERE data_type != was.data_type OR format IS DISTINCT FROM was.format
        OR was.variable_role != 'Measure'
UNION SELECT delivery_id, 'measure' FROM unkeyed WHERE name != was.name
UNION SELECT delivery_id, 'period_count' FROM unkeyed
    WHERE n_periods != len(was.represented_variables)
UNION SELECT delivery_id, 'domain_kind' FROM paired
    WHERE domain_kind IS DISTINCT FROM CASE WHEN coded THEN 'enumerated' ELSE 'described' END
UNION SELECT delivery_id, 'period_span' FROM lists
    WHERE start_day IS DISTINCT FROM p.valid_period.start
        OR stop_day IS DISTINCT FROM p.valid_period.stop
UNION SELECT delivery_id, 'missing_values' FROM lists
    WHERE sentinels IS DISTINCT FROM p.value_domain.missing_values
UNION SELECT delivery_id, 'codes' FROM lists
    WHERE codes != list_sort([item.code FOR item IN p.value_domain.code_list])
