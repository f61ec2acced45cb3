-- The lines of the plain deliveries that get built.
SELECT *, coalesce(unit_pseudonym::VARCHAR, unit_id) AS published_id
FROM mapped_lines
WHERE delivery_id IN (SELECT delivery_id FROM validate_deliveries WHERE accepted)
