SELECT delivery_id, left(start, 4) AS start_year, count(*) AS n_observations,
    count(DISTINCT published_id) AS n_units, min(start_day)::SMALLINT AS first_day,
    max(start_day)::SMALLINT AS last_day
FROM built_lines WHERE temporality = 'STATUS' GROUP BY ALL
