SELECT store, file_name, pos::INT AS pos, coalesce(n[1]::INT, 0) AS major,
    coalesce(n[2]::INT, 0) AS minor, coalesce(n[3]::INT, 0) AS patch,
    e ->> '$.name' AS name, e ->> '$.temporality' AS temporality,
    (e ->> '$.temporalCoverage.start')::INT AS coverage_start,
    (e ->> '$.temporalCoverage.stop')::INT AS coverage_stop,
    e ->> '$.identifierVariables[0].keyType.name' AS unit_type,
    e ->> '$.measureVariable.label' AS measure_label,
    json_array_length(e, '$.measureVariable.representedVariables')::INT AS n_periods,
    len(json_extract(e, '$.measureVariable.representedVariables[*].valueDomain.codeList[*]'))
        AS n_codes
FROM (
    SELECT store, file_name, regexp_extract_all(file_name, '\d+') AS n, unnest(entries) AS e,
        generate_subscripts(entries, 1) AS pos
    FROM (SELECT *, json_extract(body, '$.dataStructures[*]') AS entries FROM readable_files)
    WHERE regexp_full_match(file_name, 'metadata_all__(\d+_\d+_\d+|DRAFT)\.json')
)
