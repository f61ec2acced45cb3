SELECT store, file_name, name, n[1]::INT AS major, n[2]::INT AS minor, path
FROM (
    SELECT store, file_name, regexp_extract_all(file_name, '\d+') AS n,
        unnest(json_keys(body)) AS name, unnest(json_extract_string(body, '$.*')) AS path,
        generate_subscripts(json_keys(body), 1) AS pos
    FROM readable_files WHERE regexp_full_match(file_name, 'data_versions__\d+_\d+\.json')
)
QUALIFY pos = max(pos) OVER (PARTITION BY store, file_name, name)
