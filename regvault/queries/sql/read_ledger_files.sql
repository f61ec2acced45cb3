WITH listed AS (
    SELECT store, file_name, generate_subscripts(items, 1) AS version_pos, unnest(items) AS v
    FROM (SELECT *, json_extract(body, '$.versions[*]') AS items FROM readable_files)
    WHERE file_name = 'datastore_versions.json'
    UNION ALL
    SELECT store, file_name, 1, body::JSON FROM readable_files
    WHERE file_name = 'draft_version.json'
), changes AS (
    SELECT store, file_name, version_pos, generate_subscripts(items, 1) AS place, unnest(items) AS c
    FROM (SELECT *, json_extract(v, '$.dataStructureUpdates[*]') AS items FROM listed)
)
SELECT store, file_name, version_pos::INT AS version_pos, coalesce(place, 0)::INT AS change_pos,
    v ->> '$.version' AS version, (v ->> '$.releaseTime')::BIGINT AS release_time,
    v ->> '$.updateType' AS update_type, c ->> '$.name' AS name,
    c ->> '$.description' AS description, c ->> '$.operation' AS operation,
    c ->> '$.releaseStatus' AS release_status
FROM listed LEFT JOIN changes USING (store, file_name, version_pos)
