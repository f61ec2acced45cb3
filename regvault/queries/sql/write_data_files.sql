SELECT store, path, if(path LIKE '%.parquet', '', start_year) AS start_year, count(*) AS n_rows,
    count(DISTINCT unit_id) AS n_units, min(start_epoch_days) AS first_day,
    max(stop_epoch_days) AS last_day
FROM observations ANTI JOIN refused_files USING (store, path)
GROUP BY 1, 2, 3
