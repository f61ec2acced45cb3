WITH released AS (
    SELECT delivery_id, period_no, item.code, item.category AS old_category,
        (row_number() OVER (PARTITION BY delivery_id, period_no ORDER BY item.code, place))::INT
            AS pos
    FROM (
        SELECT delivery_id, period_no, unnest(p.value_domain.code_list) AS item,
            generate_subscripts(p.value_domain.code_list, 1) AS place
        FROM patched_periods ANTI JOIN check_patches USING (delivery_id))
), delivered AS (
    SELECT delivery_id, period_no, category,
        row_number() OVER (PARTITION BY delivery_id, period_no ORDER BY code, c.pos) AS pos
    FROM codes_per_period c
)
SELECT delivery_id, period_no, released.pos, code, old_category, category
FROM released JOIN delivered USING (delivery_id, period_no, pos)
