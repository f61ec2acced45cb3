WITH spells AS (
    SELECT DISTINCT store, unit_type, unit_id, name, value,
        start_epoch_days::INT AS first_day, stop_epoch_days::INT AS last_day
    FROM current_entries JOIN current_rows USING (store, name)
    WHERE temporality = 'EVENT' AND unit_type IS NOT NULL AND value IS NOT NULL
        AND start_epoch_days <= coalesce(stop_epoch_days, start_epoch_days)
), days AS (
    SELECT store, unit_type, unit_id, first_day AS day FROM spells
    UNION SELECT store, unit_type, unit_id, last_day + 1 FROM spells WHERE last_day IS NOT NULL
), winners AS (
    SELECT store, unit_type, unit_id, day, name,
        first(value ORDER BY first_day DESC, value DESC) AS value
    FROM days JOIN spells USING (store, unit_type, unit_id)
    WHERE day BETWEEN first_day AND coalesce(last_day, day)
    GROUP BY ALL
), states AS (
    SELECT store, unit_type, unit_id, day,
        list({'name': name, 'value': value} ORDER BY name) FILTER (name IS NOT NULL) AS state
    FROM days LEFT JOIN winners USING (store, unit_type, unit_id, day)
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY store, unit_type, unit_id ORDER BY day)
), episodes AS (
    SELECT *, count(state) OVER in_time AS number, lead(day) OVER in_time - 1 AS stop_day
    FROM changes WINDOW in_time AS (PARTITION BY store, unit_type, unit_id ORDER BY day)
)
SELECT store, unit_type, unit_id, number::INT AS episode_no, day AS start_day, stop_day,
    unnest(state, recursive := true)
FROM episodes
