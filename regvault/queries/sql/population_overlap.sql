WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY store, name) AS n
    FROM (
        SELECT DISTINCT store, name, unit_type, unit_id
        FROM current_rows JOIN current_entries USING (store, name))
)
SELECT store, a.name AS name_a, b.name AS name_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b USING (store, unit_type, unit_id)
WHERE a.name < b.name GROUP BY store, a.name, b.name, a.n, b.n
