SELECT store, name, r.version AS released_version, r.release_status AS released_status,
    d.operation AS draft_operation, coalesce(d.release_status, r.release_status) AS status
FROM (
    SELECT * FROM released_changes QUALIFY place = max(place) OVER (PARTITION BY store, name)
) r FULL JOIN draft_changes d USING (store, name)
