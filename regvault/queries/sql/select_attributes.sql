WITH kept AS (
    SELECT delivery_id, a
    FROM (
        SELECT delivery_id, unnest(d.attributeVariables) AS a,
            generate_subscripts(d.attributeVariables, 1) AS place
        FROM valid_descriptors)
    WHERE a.variableRole IN ('Start', 'Stop')
    QUALIFY row_number() OVER (PARTITION BY delivery_id, a.variableRole ORDER BY place) = 1
)
SELECT delivery_id, a.variableRole AS role,
    (row_number() OVER (PARTITION BY delivery_id ORDER BY a.variableRole))::INT AS pos,
    a.shortName AS name, [t.value FOR t IN a.name IF t.languageCode = 'no'][1] AS label,
    coalesce(type_name, a.dataType) AS data_type
FROM kept LEFT JOIN type_names ON declared = a.dataType
UNION ALL SELECT delivery_id, 'Start', 1, 'START', 'Start', 'Instant' FROM valid_descriptors
    WHERE d.attributeVariables IS NULL
UNION ALL SELECT delivery_id, 'Stop', 2, 'STOP', 'Stop', 'Instant' FROM valid_descriptors
    WHERE d.attributeVariables IS NULL
