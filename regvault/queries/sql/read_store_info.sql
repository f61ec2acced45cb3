SELECT store, file_name, CASE WHEN len(listed) > 0 THEN pos ELSE 0 END::INT AS language_pos,
    texts ->> '$.name' AS name, texts ->> '$.label' AS label,
    texts ->> '$.description' AS description,
    CASE WHEN NOT is_ledger THEN texts ->> '$.languageCode' END AS language_code,
    listed[pos] ->> '$.code' AS listed_code, listed[pos] ->> '$.label' AS listed_label
FROM (
    SELECT *, unnest(range(1, greatest(len(listed), 1) + 1)) AS pos
    FROM (
        SELECT store, file_name, file_name = 'datastore_versions.json' AS is_ledger,
            json_extract(body, CASE WHEN is_ledger THEN '$' ELSE '$.dataStore' END) AS texts,
            CASE WHEN NOT is_ledger THEN json_extract(body, '$.languages[*]') END AS listed
        FROM readable_files
    )
    WHERE is_ledger OR regexp_full_match(file_name, 'metadata_all__(\d+_\d+_\d+|DRAFT)\.json')
)
