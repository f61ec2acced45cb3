"""Spark DDL schemas for every table and JSON document. Schemas are never inferred."""

import re

LOCALIZED_TEXT_SCHEMA = "array<struct<language_code string, value string>>"
PERIOD_SCHEMA = "struct<start int, stop int>"
CHANGES_SCHEMA = "array<struct<name string, description string, operation string, release_status string>>"

VALUE_DOMAIN_SCHEMA = """struct<
    description string, unit_of_measure string,
    code_list array<struct<category string, code string>>, missing_values array<string>>"""

VARIABLE_SCHEMA = f"""struct<
    name string, label string, not_pseudonym boolean, data_type string, format string,
    variable_role string, key_type struct<name string, label string, description string>,
    represented_variables array<struct<
        description string, valid_period {PERIOD_SCHEMA}, value_domain {VALUE_DOMAIN_SCHEMA}>>>"""

ENTRY_FIELDS = {
    "name": "string",
    "temporality": "string",
    "language_code": "string",
    "sensitivity_level": "string",
    "population_description": "string",
    "subject_fields": "array<string>",
    "temporal_coverage": PERIOD_SCHEMA,
    "measure_variable": VARIABLE_SCHEMA,
    "identifier_variables": f"array<{VARIABLE_SCHEMA}>",
    "attribute_variables": f"array<{VARIABLE_SCHEMA}>",
    "temporal_status_dates": "array<int>",
    "temporal_end": "struct<description string, successors array<string>>",
}
ENTRY_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in ENTRY_FIELDS.items()
)
ENTRY_SCHEMA = f"struct<{ENTRY_COLUMNS}>"

DELIVERED_VARIABLE_SCHEMA = f"""struct<
    variable_role string, short_name string, name {LOCALIZED_TEXT_SCHEMA}, description {LOCALIZED_TEXT_SCHEMA},
    unit_type string, data_type string, format string,
    value_domain struct<
        description {LOCALIZED_TEXT_SCHEMA}, measurement_unit_description {LOCALIZED_TEXT_SCHEMA},
        code_list array<struct<
            code string, category_title {LOCALIZED_TEXT_SCHEMA}, valid_from string, valid_until string>>,
        sentinel_and_missing_values array<struct<code string, category_title {LOCALIZED_TEXT_SCHEMA}>>>>"""

DESCRIPTOR_SCHEMA = f"""struct<
    temporality_type string, sensitivity_level string, population_description {LOCALIZED_TEXT_SCHEMA},
    spatial_coverage_description {LOCALIZED_TEXT_SCHEMA}, subject_fields array<{LOCALIZED_TEXT_SCHEMA}>,
    data_revision struct<
        description {LOCALIZED_TEXT_SCHEMA}, temporal_end struct<description {LOCALIZED_TEXT_SCHEMA}, successors array<string>>>,
    identifier_variables array<struct<unit_type string>>,
    measure_variables array<{DELIVERED_VARIABLE_SCHEMA}>,
    attribute_variables array<{DELIVERED_VARIABLE_SCHEMA}>>"""

VERSION_DOCUMENT_SCHEMA = f"""struct<
    version string, description string, release_time bigint, language_code string,
    update_type string, data_structure_updates {CHANGES_SCHEMA}>"""
LEDGER_DOCUMENT_SCHEMA = f"struct<versions array<{VERSION_DOCUMENT_SCHEMA}>>"
CATALOG_DOCUMENT_SCHEMA = f"struct<data_structures array<{ENTRY_SCHEMA}>>"
POINTER_DOCUMENT_SCHEMA = "map<string, string>"
STORE_METADATA_SCHEMA = """struct<
    name string, label string, description string,
    data_store struct<name string, label string, description string, language_code string>,
    languages array<struct<code string, label string>>>"""

IDENTIFIER_KEY = ["id_type", "identifier"]

TABLE_SCHEMAS = {
    "deliveries": """
        delivery_id bigint, store string, dataset string, kind string, received_at timestamp,
        package_key binary, descriptor string""",
    "delivery_lines": "delivery_id bigint, line_no bigint, line string",
    "sealed_chunks": "delivery_id bigint, chunk_no bigint, payload binary",
    "unit_types": f"""
        unit_type string, id_type string, type_name {LOCALIZED_TEXT_SCHEMA}, type_description {LOCALIZED_TEXT_SCHEMA},
        short_name string, name {LOCALIZED_TEXT_SCHEMA}, description {LOCALIZED_TEXT_SCHEMA}, data_type string, format string,
        domain_description {LOCALIZED_TEXT_SCHEMA}""",
    "pseudonyms": "identifier string, id_type string, pseudonym bigint",
    "jobs": f"""
        job_id bigint, store string, status string, operation string, target string,
        delivery_id bigint, description string, release_status string, manifest {CHANGES_SCHEMA},
        bump_from_version string, bump_to_version string, created_at timestamp,
        created_by string""",
    "releases": f"""
        store string, major int, minor int, patch int, release_time bigint, update_type string,
        description string, updates {CHANGES_SCHEMA}""",
    "draft_changes": """
        store string, name string, pos int, description string, operation string,
        release_status string""",
    "catalog_entries": f"store string, major int, minor int, patch int, {ENTRY_COLUMNS}",
    "data_pointers": "store string, major int, minor int, name string, path string",
    "observations": """
        store string, path string, unit_id bigint, value string, start_epoch_days smallint,
        stop_epoch_days smallint, start_year string""",
    # `n_before` is optional. It is used for documents that span multiple rows.
    "store_files": "store string, file_name string, body string, n_before int",
    "store_keys": "store string, private_key string",
    "delivery_archives": """
        archive_id bigint, store string, dataset string, received_at timestamp, body binary""",
}


def to_camel_case_ddl(ddl: str) -> str:
    """Convert the field names in `ddl` to the camelCase used in JSON documents."""
    return re.sub(r"_([a-z])", lambda match: match.group(1).upper(), ddl)
