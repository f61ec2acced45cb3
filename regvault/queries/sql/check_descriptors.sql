WITH required_texts AS (
    SELECT delivery_id, d.populationDescription AS texts FROM descriptors WHERE readable
    UNION ALL SELECT delivery_id, unnest(d.subjectFields) FROM descriptors
    UNION ALL SELECT delivery_id, d.dataRevision.temporalEnd.description FROM descriptors
        WHERE d.dataRevision.temporalEnd IS NOT NULL
    UNION ALL SELECT delivery_id, m.name FROM descriptors WHERE m IS NOT NULL
    UNION ALL SELECT delivery_id, m.description FROM descriptors WHERE m.description IS NOT NULL
    UNION ALL SELECT delivery_id, m.valueDomain.description FROM descriptors
        WHERE m IS NOT NULL AND m.unitType IS NULL AND NOT coded
    UNION ALL SELECT delivery_id, m.valueDomain.measurementUnitDescription FROM descriptors
        WHERE m.valueDomain.measurementUnitDescription IS NOT NULL AND m.unitType IS NULL
            AND NOT coded
), named_units AS (
    SELECT delivery_id, unnest([v.unitType FOR v IN d.identifierVariables]) AS unit_type
    FROM descriptors
    UNION ALL SELECT delivery_id, m.unitType FROM descriptors WHERE m.unitType IS NOT NULL
)
SELECT delivery_id, 'unreadable' AS rule FROM descriptors WHERE NOT readable
UNION SELECT delivery_id, 'temporality' FROM descriptors
    WHERE readable AND coalesce(temporality, '') NOT IN ('FIXED', 'STATUS', 'ACCUMULATED', 'EVENT')
UNION SELECT delivery_id, 'missing_field' FROM descriptors
    WHERE readable AND (d.sensitivityLevel IS NULL OR d.subjectFields IS NULL
        OR d.identifierVariables[1] IS NULL OR m IS NULL OR revision IS NULL)
UNION SELECT delivery_id, 'unit_type' FROM named_units ANTI JOIN unit_types USING (unit_type)
UNION SELECT delivery_id, 'data_type' FROM descriptors
    WHERE m IS NOT NULL AND m.unitType IS NULL
        AND coalesce(m.dataType, '') NOT IN ('STRING', 'LONG', 'DOUBLE', 'DATE')
UNION SELECT delivery_id, 'code_list' FROM descriptors
    WHERE coded AND len(m.valueDomain.codeList) = 0
UNION SELECT delivery_id, 'code_list' FROM listed_sentinels WHERE code IS NULL
UNION SELECT delivery_id, 'code_list' FROM listed_codes
    WHERE code IS NULL OR first_day IS NULL OR (NOT is_open AND last_day IS NULL)
        OR last_day < first_day
UNION SELECT delivery_id, 'language' FROM listed_codes WHERE category IS NULL
UNION SELECT delivery_id, 'language' FROM listed_sentinels WHERE category IS NULL
UNION SELECT delivery_id, 'language' FROM required_texts
    WHERE [t.value FOR t IN texts IF t.languageCode = 'no'][1] IS NULL
