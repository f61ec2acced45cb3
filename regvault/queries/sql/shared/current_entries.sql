-- The entries of each store's latest release.
SELECT e.*, identifier_variables[1].key_type.name AS unit_type,
    measure_variable.key_type.name AS linked_type,
    len([p FOR p IN measure_variable.represented_variables
        IF p.value_domain.code_list IS NOT NULL AND p.value_domain.description IS NULL
            AND p.value_domain.unit_of_measure IS NULL]) > 0 AS coded
FROM catalog_entries e JOIN versions USING (store, major, minor, patch)
WHERE is_latest
