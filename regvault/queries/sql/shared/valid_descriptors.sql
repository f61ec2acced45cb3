-- The descriptors that break no rule.
SELECT * FROM descriptors WHERE delivery_id NOT IN (SELECT delivery_id FROM check_descriptors)
