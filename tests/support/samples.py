"""Factories for valid sample rows. All names, identifiers and keys are synthetic."""

import json
from datetime import UTC, datetime, timedelta

START = datetime(2025, 1, 1, tzinfo=UTC)
CHANGE_FIELDS = ("name", "description", "operation", "release_status")


def texts(value: str, language_key: str = "languageCode") -> list[dict]:
    return [
        {language_key: "en", "value": f"{value} in English"},
        {language_key: "no", "value": value},
    ]


def unit_type(name: str, id_type: str | None, data_type: str = "STRING") -> dict:
    localized_fields = [
        "type_name",
        "type_description",
        "name",
        "description",
        "domain_description",
    ]
    return {
        field: texts(f"{name} {field}", "language_code") for field in localized_fields
    } | {
        "unit_type": name,
        "id_type": id_type,
        "short_name": f"{name}_KEY",
        "data_type": data_type,
        "format": id_type and "RandomUInt48",
    }


UNIT_TYPES = [
    unit_type("PERSON", "PERSON_NO"),
    unit_type("FAMILY", "PERSON_NO"),
    unit_type("FIRM", "FIRM_NO"),
    unit_type("TOWN", None, "LONG"),
]


def code(
    value: str | None,
    valid_from: str | None,
    valid_until: str | None = None,
    label=None,
):
    return {
        "code": value,
        "categoryTitle": texts(label or f"label {value}"),
        "validFrom": valid_from,
        "validUntil": valid_until,
    }


def make_described_measure(data_type: str = "STRING", label: str = "Measure") -> dict:
    domain = {"description": texts("any value")}
    return {"name": texts(label), "dataType": data_type, "valueDomain": domain}


def make_coded_measure(codes: list[dict], sentinels=(), label: str = "Measure") -> dict:
    missing_values = [
        {"code": value, "categoryTitle": texts(f"label {value}")} for value in sentinels
    ]
    domain = {"codeList": codes, "sentinelAndMissingValues": missing_values or None}
    return {"name": texts(label), "dataType": "STRING", "valueDomain": domain}


def make_keyed_measure(unit: str, label: str = "Measure") -> dict:
    return {"name": texts(label), "unitType": unit}


def descriptor(
    temporality="FIXED", measure=None, unit="PERSON", revision="first", **more
) -> dict:
    return {
        "temporalityType": temporality,
        "sensitivityLevel": "PUBLIC",
        "populationDescription": texts("everyone"),
        "subjectFields": [texts("society")],
        "dataRevision": {"description": [{"languageCode": "nn", "value": revision}]},
        "identifierVariables": [{"unitType": unit}],
        "measureVariables": [measure or make_described_measure()],
    } | more


def delivery(
    delivery_id: int, content: dict | str | None, kind="plain", **more
) -> dict:
    return {
        "delivery_id": delivery_id,
        "store": "s",
        "dataset": f"D{delivery_id}",
        "kind": kind,
        "received_at": START,
        "package_key": None,
        "descriptor": json.dumps(content) if isinstance(content, dict) else content,
    } | more


def lines(delivery_id: int, *raw_lines: str) -> list[tuple]:
    return [
        (delivery_id, line_number, line)
        for line_number, line in enumerate(raw_lines, 1)
    ]


def period(start=None, stop=None, codes=None, missing_values=None) -> dict:
    """Build a catalog variable period: an enumerated domain if `codes` is given, else described."""
    domain = dict.fromkeys(
        ["description", "unit_of_measure", "code_list", "missing_values"]
    )
    if codes is None:
        domain.update(description="released domain", unit_of_measure="N/A")
    else:
        code_list = [
            {"category": f"old {c} {i}", "code": c} for i, c in enumerate(codes)
        ]
        domain.update(code_list=code_list, missing_values=list(missing_values or []))
    valid_period = {"start": start, "stop": stop}
    return {
        "description": "released text",
        "valid_period": valid_period,
        "value_domain": domain,
    }


def variable(
    name: str, role: str, key: str | None = None, periods=None, **more
) -> dict:
    is_pseudonymized = key not in (None, "TOWN")
    return {
        "name": name,
        "label": f"released {name}",
        "not_pseudonym": not is_pseudonymized,
        "data_type": "Long" if key else "String",
        "format": "RandomUInt48" if is_pseudonymized else None,
        "variable_role": role,
        "key_type": key
        and {"name": key, "label": f"old {key}", "description": f"old {key}"},
        "represented_variables": [period(0, 9)] if periods is None else periods,
    } | more


def entry(
    name: str, version=(1, 0, 0), store="s", unit="PERSON", measure=None, **more
) -> dict:
    return dict(zip(("major", "minor", "patch"), version)) | {
        "store": store,
        "name": name,
        "temporality": "FIXED",
        "language_code": "no",
        "sensitivity_level": "PUBLIC",
        "population_description": "released population",
        "subject_fields": ["released subject"],
        "temporal_coverage": {"start": 0, "stop": 9},
        "measure_variable": measure or variable(name, "Measure"),
        "identifier_variables": [variable("ID", "Identifier", unit)],
        "attribute_variables": [variable("START", "Start"), variable("STOP", "Stop")],
        "temporal_status_dates": None,
        "temporal_end": None,
        **more,
    }


def change(name: str, operation: str, status: str, description: str = "why") -> dict:
    return dict(zip(CHANGE_FIELDS, (name, description, operation, status)))


def release(version: tuple, operations: dict[str, str], store="s", **more) -> dict:
    updates = [
        change(name, operation, "DELETED" if operation == "REMOVE" else "RELEASED")
        for name, operation in operations.items()
    ]
    return dict(zip(("major", "minor", "patch"), version)) | {
        "store": store,
        "release_time": 1_700_000_000,
        "update_type": "MAJOR",
        "description": "a release",
        "updates": updates,
        **more,
    }


def job(job_id: int, operation: str, target: str = "DATASTORE", **more) -> dict:
    return {
        "job_id": job_id,
        "store": "s",
        "status": "queued",
        "operation": operation,
        "target": target,
        "delivery_id": None,
        "description": f"job {job_id}",
        "release_status": None,
        "manifest": None,
        "bump_from_version": "0.0.0.0",
        "bump_to_version": "0.0.0.0",
        "created_at": START + timedelta(minutes=job_id),
        "created_by": "tester",
    } | more
