-- Data types as descriptors declare them, and as catalogs name them.
SELECT * FROM (
    VALUES ('STRING', 'String'), ('LONG', 'Long'), ('DOUBLE', 'Double'), ('DATE', 'Instant')
) AS names (declared, type_name)
