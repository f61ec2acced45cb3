-- The rows in each data file.
SELECT store, path, count(*) AS n_rows FROM observations GROUP BY ALL
