WITH RECURSIVE steps AS (
    SELECT store, name, unnest(temporal_end.successors) AS successor FROM current_entries
), walks AS (
    SELECT *, 1 AS hops, count(*) OVER (PARTITION BY store) AS longest FROM steps
    UNION
    SELECT w.store, w.name, s.successor, hops + 1, longest
    FROM walks w JOIN steps s ON s.store = w.store AND s.name = w.successor
    WHERE hops < longest
)
SELECT w.store, w.name, successor, min(hops) AS hops,
    CASE WHEN e.name IS NULL THEN 'unknown' WHEN e.temporal_end IS NULL THEN 'active'
        ELSE 'ended' END AS state
FROM walks w LEFT JOIN current_entries e ON e.store = w.store AND e.name = successor
WHERE successor != w.name GROUP BY ALL
