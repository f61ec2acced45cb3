WITH sets AS (
    SELECT *, dense_rank() OVER (PARTITION BY store ORDER BY major, minor) AS place
    FROM data_pointers
), replaced AS (
    SELECT b.store, b.major, b.minor, b.name, a.path AS old_path, b.path AS new_path
    FROM sets a JOIN sets b ON a.store = b.store AND a.name = b.name AND a.place + 1 = b.place
    WHERE a.path != b.path
), by_row AS (
    SELECT r.*, unit_id, value, start_epoch_days, stop_epoch_days,
        count(*) FILTER (path = new_path) AS n_new, count(*) FILTER (path = old_path) AS n_old
    FROM replaced r
    LEFT JOIN observations o ON o.store = r.store AND o.path IN (old_path, new_path)
    GROUP BY ALL
), by_unit AS (
    SELECT store, major, minor, name, old_path, new_path, unit_id, sum(n_new) AS n_new,
        sum(n_old) AS n_old, sum(least(n_new, n_old)) AS kept
    FROM by_row GROUP BY ALL
)
SELECT store, major, minor, name, old_path, new_path, sum(kept)::BIGINT AS n_kept,
    sum(n_new - kept)::BIGINT AS n_added, sum(n_old - kept)::BIGINT AS n_dropped,
    count(unit_id) FILTER (n_old = 0) AS n_new_units,
    count(unit_id) FILTER (n_new = 0) AS n_lost_units
FROM by_unit GROUP BY ALL
