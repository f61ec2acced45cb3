WITH RECURSIVE typed AS (
    SELECT *, CASE
        WHEN place = 1 OR list_has_any([u.operation FOR u IN updates], ['CHANGE', 'REMOVE'])
            THEN 'MAJOR'
        WHEN list_contains([u.operation FOR u IN updates], 'ADD') THEN 'MINOR' ELSE 'PATCH'
    END AS expected_type
    FROM versions
), renumbered AS (
    SELECT store, place, [1, 0, 0] AS n FROM typed WHERE place = 1
    UNION ALL
    SELECT t.store, t.place, CASE expected_type WHEN 'MAJOR' THEN [n[1] + 1, 0, 0]
        WHEN 'MINOR' THEN [n[1], n[2] + 1, 0] ELSE [n[1], n[2], n[3] + 1] END
    FROM renumbered r JOIN typed t ON t.store = r.store AND t.place = r.place + 1
)
SELECT store, version, update_type, array_to_string(n, '.') || '.0' AS expected_version,
    expected_type
FROM typed JOIN renumbered USING (store, place)
WHERE version != expected_version OR update_type IS DISTINCT FROM expected_type
