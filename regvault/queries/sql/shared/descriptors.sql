-- Each delivery with its descriptor d and first measure m.
SELECT *,
    d.temporalityType AS temporality,
    d.dataRevision.description[1].value AS revision,
    d.measureVariables[1] AS m,
    (m).unitType IS NULL AND (m).valueDomain.codeList IS NOT NULL AS coded
FROM (
    SELECT delivery_id, store, dataset, kind,
        coalesce(json_valid(descriptor) AND regexp_matches(descriptor, '^\s*\{'), false)
            AS readable,
        json_transform(CASE WHEN readable THEN descriptor END, replace('{
            "temporalityType": "VARCHAR", "sensitivityLevel": "VARCHAR",
            "populationDescription": TEXTS, "subjectFields": [TEXTS],
            "dataRevision": {"description": TEXTS,
                "temporalEnd": {"description": TEXTS, "successors": ["VARCHAR"]}},
            "identifierVariables": [{"unitType": "VARCHAR"}],
            "attributeVariables": [{"variableRole": "VARCHAR", "shortName": "VARCHAR",
                "name": TEXTS, "dataType": "VARCHAR"}],
            "measureVariables": [{"name": TEXTS, "description": TEXTS, "unitType": "VARCHAR",
                "dataType": "VARCHAR", "format": "VARCHAR",
                "valueDomain": {"description": TEXTS, "measurementUnitDescription": TEXTS,
                    "codeList": [{"code": "VARCHAR", "categoryTitle": TEXTS,
                        "validFrom": "VARCHAR", "validUntil": "VARCHAR"}],
                    "sentinelAndMissingValues": [{"code": "VARCHAR", "categoryTitle": TEXTS}]}}]
        }', 'TEXTS', '[{"languageCode": "VARCHAR", "value": "VARCHAR"}]')) AS d
    FROM deliveries
)
