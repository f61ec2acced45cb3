SELECT store, name, id_type, count(*) AS n_rows, count(*) FILTER (NOT known) AS n_unknown_rows,
    count(DISTINCT value) FILTER (NOT known) AS n_unknown_units
FROM (
    SELECT store, name, id_type, value, EXISTS (
        SELECT 1 FROM pseudonyms p WHERE p.id_type = u.id_type AND pseudonym::VARCHAR = value)
        AS known
    FROM current_rows JOIN current_entries USING (store, name)
    JOIN registered_units u ON u.unit_type = linked_type
    WHERE id_type IS NOT NULL AND value IS NOT NULL
)
GROUP BY ALL
