WITH whole AS (
    SELECT *, (start IS NOT NULL AND start_day IS NULL) OR (stop IS NOT NULL AND stop_day IS NULL)
        AS has_bad_date
    FROM typed_lines WHERE n_fields = 5
)
SELECT delivery_id, line_no, 'field_count' AS rule FROM typed_lines WHERE n_fields != 5
UNION ALL SELECT delivery_id, line_no, 'missing_id' FROM whole WHERE unit_id IS NULL
UNION ALL SELECT delivery_id, line_no, 'missing_value' FROM whole WHERE value IS NULL
UNION ALL SELECT delivery_id, line_no, 'bad_value' FROM whole
    WHERE value IS NOT NULL AND parsed_as IS NOT NULL
        AND value_long IS NULL AND value_double IS NULL
UNION ALL SELECT delivery_id, line_no, 'bad_date' FROM whole WHERE has_bad_date
UNION ALL SELECT delivery_id, line_no, 'bad_period' FROM whole
    WHERE NOT has_bad_date AND CASE temporality
        WHEN 'FIXED' THEN start IS NOT NULL OR stop IS NULL
        WHEN 'STATUS' THEN start IS NULL OR stop IS NULL OR start != stop
        WHEN 'ACCUMULATED' THEN start IS NULL OR stop IS NULL OR start > stop
        WHEN 'EVENT' THEN start IS NULL OR start > stop END
