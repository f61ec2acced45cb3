WITH snapshots AS (
    SELECT place, e.* FROM versions JOIN catalog_entries e USING (store, major, minor, patch)
), compared AS (
    SELECT store, place, name,
        CASE WHEN a.major IS NULL THEN 'added' WHEN b.major IS NULL THEN 'removed'
            ELSE 'altered' END AS difference,
        CASE WHEN difference = 'altered' THEN concat_ws('|',
            if(a.temporality != b.temporality, 'temporality', NULL),
            if(a.language_code != b.language_code, 'language_code', NULL),
            if(a.sensitivity_level != b.sensitivity_level, 'sensitivity_level', NULL),
            if(a.population_description != b.population_description,
                'population_description', NULL),
            if(a.subject_fields IS DISTINCT FROM b.subject_fields, 'subject_fields', NULL),
            if(a.temporal_coverage IS DISTINCT FROM b.temporal_coverage, 'temporal_coverage', NULL),
            if(a.measure_variable IS DISTINCT FROM b.measure_variable, 'measure_variable', NULL),
            if(a.identifier_variables IS DISTINCT FROM b.identifier_variables,
                'identifier_variables', NULL),
            if(a.attribute_variables IS DISTINCT FROM b.attribute_variables,
                'attribute_variables', NULL),
            if(a.temporal_status_dates IS DISTINCT FROM b.temporal_status_dates,
                'temporal_status_dates', NULL),
            if(a.temporal_end IS DISTINCT FROM b.temporal_end, 'temporal_end', NULL)
        ) END AS fields
    FROM (SELECT * REPLACE (place + 1 AS place) FROM snapshots) a
    FULL JOIN snapshots b USING (store, place, name)
)
SELECT store, version, name, difference, fields
FROM compared JOIN versions USING (store, place) WHERE fields IS DISTINCT FROM ''
