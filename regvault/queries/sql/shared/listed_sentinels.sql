-- The sentinels of each code list.
SELECT delivery_id, pos, item.code,
    [t.value FOR t IN item.categoryTitle IF t.languageCode = 'no'][1] AS category
FROM (
    SELECT delivery_id, unnest(m.valueDomain.sentinelAndMissingValues) AS item,
        generate_subscripts(m.valueDomain.sentinelAndMissingValues, 1) AS pos
    FROM descriptors WHERE coded
)
