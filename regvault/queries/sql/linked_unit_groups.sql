WITH RECURSIVE links AS (
    SELECT store, unit_type, unit_id AS a, try_cast(value AS BIGINT) AS b
    FROM current_rows JOIN current_entries USING (store, name)
    WHERE linked_type = unit_type AND regexp_full_match(value, '\d+') AND b IS NOT NULL
), both_ways AS (
    SELECT * FROM links UNION SELECT store, unit_type, b, a FROM links
), reached AS (
    -- The least unit of a group has no lesser neighbour, so only such units need to set out.
    SELECT store, unit_type, a AS origin, a AS unit_id FROM both_ways
    GROUP BY store, unit_type, a HAVING min(b) >= a
    UNION
    SELECT r.store, r.unit_type, origin, b
    FROM reached r JOIN both_ways l ON l.store = r.store AND l.unit_type = r.unit_type
        AND a = unit_id
    WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY store, unit_type, group_id) AS group_size
FROM (SELECT store, unit_type, unit_id, min(origin) AS group_id FROM reached GROUP BY ALL)
