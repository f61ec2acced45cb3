-- The draft catalog.
SELECT * FROM catalog_entries WHERE major = 0 AND minor = 0 AND patch = 0
