SELECT delivery_id, code, count(*) AS n_lines, min(used_on) AS first_day, max(used_on) AS last_day
FROM (SELECT *, value AS code, coalesce(start_day, stop_day) AS used_on FROM sound_lines) l
SEMI JOIN valid_descriptors USING (delivery_id)
SEMI JOIN listed_codes USING (delivery_id, code)
ANTI JOIN listed_sentinels USING (delivery_id, code)
WHERE NOT EXISTS (
    SELECT 1 FROM listed_codes c
    WHERE c.delivery_id = l.delivery_id AND c.code = l.code
        AND used_on >= c.first_day AND (c.is_open OR used_on <= c.last_day))
GROUP BY ALL
