-- The unit types with their texts in one language.
SELECT unit_type, id_type, short_name, data_type, format,
    [t.value FOR t IN name IF t.language_code = 'no'][1] AS label,
    [t.value FOR t IN description IF t.language_code = 'no'][1] AS description,
    [t.value FOR t IN type_name IF t.language_code = 'no'][1] AS key_label,
    [t.value FOR t IN type_description IF t.language_code = 'no'][1] AS key_description,
    [t.value FOR t IN domain_description IF t.language_code = 'no'][1] AS domain_description
FROM unit_types
