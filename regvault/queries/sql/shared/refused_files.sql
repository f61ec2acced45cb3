-- The by-year data files with a row that has no four-digit year.
SELECT DISTINCT store, path FROM observations
WHERE path NOT LIKE '%.parquet' AND NOT regexp_full_match(coalesce(start_year, ''), '\d{4}')
