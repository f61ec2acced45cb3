-- Each valid metadata delivery with the current entry e that it would patch.
SELECT delivery_id, v.coded, e
FROM valid_descriptors v JOIN current_entries e ON e.store = v.store AND e.name = v.dataset
WHERE kind = 'metadata'
