SELECT store, name, arg_max(version, place) AS version, arg_max(operation, place) AS operation,
    arg_max(release_status, place) AS release_status, arg_min(c.version, place) AS first_version,
    count(*) AS n_changes
FROM released_changes c GROUP BY store, name
