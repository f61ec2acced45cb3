-- The lines of plain deliveries. A field that does not parse gives null.
SELECT l.*, store, dataset, temporality, coded,
    CASE WHEN m.unitType IS NULL AND m.dataType IN ('LONG', 'DOUBLE', 'DATE')
        THEN m.dataType END AS parsed_as,
    CASE WHEN parsed_as = 'LONG' AND regexp_full_match(value, '[+-]?\d+')
            THEN try_cast(value AS BIGINT)
        WHEN parsed_as = 'DATE' AND regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
            THEN try_cast(value AS DATE) - DATE '1970-01-01' END AS value_long,
    CASE WHEN parsed_as = 'DOUBLE' AND regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS value_double,
    CASE WHEN regexp_full_match(start, '\d{4}-\d\d-\d\d')
        AND start BETWEEN '1880-04-14' AND '2059-09-18'
        THEN (try_cast(start AS DATE) - DATE '1970-01-01')::INT END AS start_day,
    CASE WHEN regexp_full_match(stop, '\d{4}-\d\d-\d\d')
        AND stop BETWEEN '1880-04-14' AND '2059-09-18'
        THEN (try_cast(stop AS DATE) - DATE '1970-01-01')::INT END AS stop_day
FROM read_deliveries l JOIN descriptors USING (delivery_id)
WHERE kind = 'plain'
