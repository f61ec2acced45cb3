-- The rows of each dataset's current file.
SELECT * FROM current_pointers JOIN observations USING (store, path)
