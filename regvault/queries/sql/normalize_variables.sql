WITH variables AS (
    SELECT delivery_id, 'Identifier' AS role, pos, short_name AS name, label, description,
        unit_type, NULL AS own_type, NULL AS own_format
    FROM (
        SELECT delivery_id, unnest([v.unitType FOR v IN d.identifierVariables]) AS unit_type,
            generate_subscripts(d.identifierVariables, 1) AS pos
        FROM valid_descriptors
    ) JOIN registered_units USING (unit_type)
    UNION ALL
    SELECT delivery_id, 'Measure', 1, dataset,
        [t.value FOR t IN m.name IF t.languageCode = 'no'][1],
        coalesce([t.value FOR t IN m.description IF t.languageCode = 'no'][1], 'N/A'),
        m.unitType, m.dataType, m.format
    FROM valid_descriptors
)
SELECT delivery_id, role, pos::INT AS pos, name, v.label, v.description,
    id_type IS NULL AS not_pseudonym,
    CASE WHEN not_pseudonym THEN coalesce(type_name, u.data_type) ELSE 'Long' END AS data_type,
    CASE WHEN unit_type IS NULL THEN own_format ELSE u.format END AS format,
    unit_type AS key_type, key_label, key_description
FROM variables v
LEFT JOIN registered_units u USING (unit_type)
LEFT JOIN type_names ON declared = coalesce(u.data_type, own_type)
