SELECT delivery_id, u.id_type AS unit_id_type, v.id_type AS value_id_type,
    CASE WHEN u.unit_type IS NULL OR (m.unitType IS NOT NULL AND v.unit_type IS NULL)
            THEN 'unregistered'
        WHEN u.id_type IS NULL AND v.id_type IS NULL THEN 'none'
        WHEN u.id_type IS NULL THEN 'value' WHEN v.id_type IS NULL THEN 'id' ELSE 'both'
    END AS action
FROM descriptors
LEFT JOIN unit_types u ON u.unit_type = d.identifierVariables[1].unitType
LEFT JOIN unit_types v ON v.unit_type = m.unitType
WHERE readable AND kind IN ('plain', 'sealed')
