-- The pointers of each store's latest release.
SELECT store, name, path FROM data_pointers JOIN versions USING (store, major, minor)
WHERE is_latest
