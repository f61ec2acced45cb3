-- Each release with its version as text and its place in its store.
SELECT *, concat_ws('.', major, minor, patch, 0) AS version,
    row_number() OVER (PARTITION BY store ORDER BY major, minor, patch) AS place,
    row_number() OVER (PARTITION BY store ORDER BY major DESC, minor DESC, patch DESC) = 1
        AS is_latest
FROM releases
