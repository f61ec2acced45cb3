SELECT store, name, version, (row_number() OVER in_order)::INT AS change_no, operation,
    release_status, release_time, lead(version) OVER in_order AS next_version,
    lead(release_time) OVER in_order AS next_time,
    (SELECT CASE WHEN x.operation != 'REMOVE' THEN x.version END FROM released_changes x
        WHERE x.store = c.store AND x.name = c.name AND x.place <= c.place
            AND x.operation != 'PATCH_METADATA'
        ORDER BY x.place DESC LIMIT 1) AS data_version
FROM released_changes c WINDOW in_order AS (PARTITION BY store, name ORDER BY place)
