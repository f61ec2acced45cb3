SELECT *, n_lines > 0
    AND descriptor_errors + row_errors + duplicate_keys + overlapping_lines + unknown_codes = 0
    AS accepted
FROM (
    SELECT delivery_id,
        (SELECT count(*) FROM delivery_lines x WHERE x.delivery_id = d.delivery_id) AS n_lines,
        (SELECT count(*) FROM check_descriptors x WHERE x.delivery_id = d.delivery_id)
            AS descriptor_errors,
        (SELECT count(*) FROM check_rows x WHERE x.delivery_id = d.delivery_id) AS row_errors,
        (SELECT count(*) FROM check_duplicates x WHERE x.delivery_id = d.delivery_id)
            AS duplicate_keys,
        (SELECT count(*) FROM check_overlaps x WHERE x.delivery_id = d.delivery_id)
            AS overlapping_lines,
        (SELECT count(*) FROM check_codes x WHERE x.delivery_id = d.delivery_id) AS unknown_codes
    FROM deliveries d WHERE kind = 'plain'
)
