SELECT delivery_id, readable, temporality, d.sensitivityLevel AS sensitivity_level,
    d.identifierVariables[1].unitType AS unit_type, m.unitType AS measure_unit_type,
    m.dataType AS data_type, revision,
    CASE WHEN readable THEN coalesce(len(d.identifierVariables), 0)::INT END AS n_identifiers,
    CASE WHEN readable THEN coalesce(len(d.measureVariables), 0)::INT END AS n_measures,
    CASE WHEN readable THEN coalesce(len(m.valueDomain.codeList), 0)::INT END AS n_codes
FROM descriptors
