SELECT *, stated_start IS NOT DISTINCT FROM first_day AND stated_stop IS NOT DISTINCT FROM last_day
    AND n_unlisted_dates = 0 AND n_empty_dates = 0 AS is_accurate
FROM (
    SELECT store, name, temporal_coverage.start AS stated_start,
        temporal_coverage.stop AS stated_stop,
        least(min(start_epoch_days), min(stop_epoch_days))::INT AS first_day,
        greatest(max(start_epoch_days), max(stop_epoch_days))::INT AS last_day,
        (count(DISTINCT status_day) FILTER (NOT list_contains(listed, status_day)))::INT
            AS n_unlisted_dates,
        (any_value(list_unique(listed))
            - count(DISTINCT status_day) FILTER (list_contains(listed, status_day)))::INT
            AS n_empty_dates
    FROM (
        SELECT *, if(temporality = 'STATUS', start_epoch_days, NULL) AS status_day,
            coalesce(if(temporality = 'STATUS', temporal_status_dates, NULL), []) AS listed
        FROM current_rows JOIN current_entries USING (store, name))
    GROUP BY ALL
)
