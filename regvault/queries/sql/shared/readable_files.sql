-- The store files that are one complete JSON object.
SELECT store, file_name, CASE WHEN json_valid(body) THEN body END AS body
FROM store_files WHERE json_valid(body) AND regexp_matches(body, '^\s*\{')
