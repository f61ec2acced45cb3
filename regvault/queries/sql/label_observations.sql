WITH periods AS (
    SELECT store, name, unnest(measure_variable.represented_variables) AS p,
        generate_subscripts(measure_variable.represented_variables, 1)::INT AS period_no
    FROM current_entries WHERE coded
), dated AS (
    SELECT *, coalesce(start_epoch_days, stop_epoch_days) AS seen_on
    FROM current_rows SEMI JOIN periods USING (store, name) WHERE value IS NOT NULL
), counts AS (
    SELECT store, name, period_no, value, count(*) AS n_rows, count(DISTINCT unit_id) AS n_units
    FROM (
        SELECT *, (SELECT coalesce(min(period_no), 0) FROM periods x
            WHERE x.store = r.store AND x.name = r.name
                AND seen_on BETWEEN coalesce(p.valid_period.start, -99999)
                    AND coalesce(p.valid_period.stop, 99999)) AS period_no
        FROM dated r)
    GROUP BY ALL
)
SELECT store, name, period_no, value,
    [item.category FOR item IN p.value_domain.code_list IF item.code = value][1] AS category,
    coalesce(list_contains(p.value_domain.missing_values, value), false) AS is_missing,
    n_rows, n_units
FROM counts LEFT JOIN periods USING (store, name, period_no)
