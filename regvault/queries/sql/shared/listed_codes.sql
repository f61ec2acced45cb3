-- The items of each code list. A date that is not real gives a null day.
SELECT delivery_id, pos, item.code, item.validUntil IS NULL AS is_open,
    [t.value FOR t IN item.categoryTitle IF t.languageCode = 'no'][1] AS category,
    CASE WHEN regexp_full_match(item.validFrom, '\d{4}-\d\d-\d\d') AND item.validFrom >= '0001'
        THEN (try_cast(item.validFrom AS DATE) - DATE '1970-01-01')::INT END AS first_day,
    CASE WHEN regexp_full_match(item.validUntil, '\d{4}-\d\d-\d\d') AND item.validUntil >= '0001'
        THEN (try_cast(item.validUntil AS DATE) - DATE '1970-01-01')::INT END AS last_day
FROM (
    SELECT delivery_id, unnest(m.valueDomain.codeList) AS item,
        generate_subscripts(m.valueDomain.codeList, 1) AS pos
    FROM descriptors WHERE coded
)
