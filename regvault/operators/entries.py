"""Convert multilingual descriptors into single-language catalog entries."""

from pyspark.sql import DataFrame

from regvault.functions.metadata import (
    DEFAULT_LANGUAGE,
    to_catalog_type,
    localized_text,
    localized_text_or_placeholder,
)
from regvault.functions.sql import let, literal, struct_expr
from regvault.operators.code_lists import (
    period_code_list_expr,
    period_chunks_expr,
    codes_expr,
    sentinels_expr,
)
from regvault.runtime.frames import empty_dataframe
from regvault.schemas import VALUE_DOMAIN_SCHEMA, VARIABLE_SCHEMA

ATTRIBUTE_ROLES = ["Start", "Stop"]

_COVERAGE_SCHEMA = """
    delivery_id bigint, coverage_start int, coverage_stop int, status_days array<int>"""
_COVERAGE_PERIOD = struct_expr(start="coverage_start", stop="coverage_stop")


def catalog_entries(
    descriptors: DataFrame,
    coverage: DataFrame | None = None,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Build one catalog entry per valid descriptor, with its `delivery_id` and `store`.

    `coverage` is the `temporal_coverage` of the data. If it is omitted, as for a metadata patch,
    the entries have no temporal coverage.
    """
    if coverage is None:
        coverage = empty_dataframe(descriptors.sparkSession, _COVERAGE_SCHEMA)
    subjects = f"transform(descriptor.subject_fields, subject -> {localized_text('subject', language)})"
    return descriptors.join(coverage, "delivery_id", "left").selectExpr(
        "delivery_id",
        "store",
        "dataset AS name",
        "temporality",
        f"{literal(language)} AS language_code",
        "descriptor.sensitivity_level",
        f"{localized_text('descriptor.population_description', language)} AS population_description",
        f"{subjects} AS subject_fields",
        f"{_COVERAGE_PERIOD} AS temporal_coverage",
        f"{_build_measure(language)} AS measure_variable",
        f"transform(identifier_units, unit -> {_build_identifier('unit')}) AS identifier_variables",
        f"{_build_attributes(language)} AS attribute_variables",
        "status_days AS temporal_status_dates",
        f"{_build_temporal_end(language)} AS temporal_end",
    )


def _build_identifier(unit: str) -> str:
    return _build_variable(
        role="'Identifier'",
        name=f"{unit}.short_name",
        label=f"{unit}.label",
        typed_by=unit,
        id_type=f"{unit}.id_type",
        key_type=f"{unit}.key_type",
        periods=_build_described_period(
            f"{unit}.description", f"{unit}.domain_description"
        ),
    )


def _build_measure(language: str) -> str:
    """Build the measure variable, inheriting data type and domain from its unit type, if any."""

    def resolve_field(from_measure: str, from_unit_type: str) -> str:
        return f"IF(measure_unit IS NULL, {from_measure}, {from_unit_type})"

    domain = "measure.value_domain"
    description = localized_text_or_placeholder("measure.description", language)
    described_periods = _build_described_period(
        description,
        resolve_field(
            localized_text(f"{domain}.description", language),
            "measure_unit.domain_description",
        ),
        resolve_field(
            localized_text_or_placeholder(
                f"{domain}.measurement_unit_description", language
            ),
            "'N/A'",
        ),
    )
    code_list = period_code_list_expr("period", "era.codes", "sentinels")
    period = _build_period(
        description, "period", code_list=code_list, missing_values="sentinels.code"
    )
    enumerated_periods = let(
        f"""flatten(transform({period_chunks_expr("codes")},
            era -> transform(era.periods, period -> {period})))""",
        codes=codes_expr(language),
        sentinels=sentinels_expr(language),
    )
    return _build_variable(
        role="'Measure'",
        name="dataset",
        label=localized_text("measure.name", language),
        typed_by=resolve_field(
            "struct(measure.data_type, measure.format)",
            "struct(measure_unit.data_type, measure_unit.format)",
        ),
        id_type="measure_unit.id_type",
        key_type="measure_unit.key_type",
        periods=f"IF(coded, {enumerated_periods}, {described_periods})",
    )


def _build_attributes(language: str) -> str:
    """Build the first start and first stop attribute, or defaults if none are declared."""
    roles = f"array({', '.join(map(literal, ATTRIBUTE_ROLES))})"
    default_variable = _build_variable(
        role="role",
        name="upper(role)",
        label="role",
        typed_by=struct_expr(data_type="'DATE'", format="CAST(NULL AS string)"),
        periods=_build_described_period("'N/A'", "'Days since 1970-01-01'"),
    )
    domain = "attribute.value_domain"
    declared_variable = _build_variable(
        role="attribute.variable_role",
        name="attribute.short_name",
        label=localized_text("attribute.name", language),
        typed_by="attribute",
        periods=_build_described_period(
            localized_text_or_placeholder("attribute.description", language),
            localized_text_or_placeholder(f"{domain}.description", language),
            localized_text_or_placeholder(
                f"{domain}.measurement_unit_description", language
            ),
        ),
    )
    first_per_role = f"""array_compact(transform({roles}, role ->
        get(filter(descriptor.attribute_variables, given -> given.variable_role = role), 0)))"""
    return f"""IF(descriptor.attribute_variables IS NULL,
        transform({roles}, role -> {default_variable}), transform({first_per_role}, attribute -> {declared_variable}))"""


def _build_temporal_end(language: str) -> str:
    temporal_end = "descriptor.data_revision.temporal_end"
    normalized = struct_expr(
        description=localized_text(f"{temporal_end}.description", language),
        successors=f"IF(size({temporal_end}.successors) > 0, {temporal_end}.successors, NULL)",
    )
    return f"IF({temporal_end} IS NULL, NULL, {normalized})"


def _build_variable(
    *,
    role: str,
    name: str,
    label: str,
    typed_by: str,
    periods: str,
    id_type: str = "NULL",
    key_type: str = "NULL",
) -> str:
    """Build a catalog variable. `typed_by` is a struct with its declared data type and format."""
    variable = struct_expr(
        name=name,
        label=label,
        not_pseudonym=f"{id_type} IS NULL",
        data_type=f"IF({id_type} IS NULL, {to_catalog_type(f'{typed_by}.data_type')}, 'Long')",
        format=f"{typed_by}.format",
        variable_role=role,
        key_type=key_type,
        represented_variables=periods,
    )
    return f"CAST({variable} AS {VARIABLE_SCHEMA})"


def _build_described_period(
    description: str, domain: str, unit_of_measure: str = "'N/A'"
) -> str:
    """Build the single period of a variable with no code list, spanning the temporal coverage."""
    return f"array({_build_period(description, _COVERAGE_PERIOD, domain, unit_of_measure)})"


def _build_period(
    description: str,
    valid_period: str,
    domain: str = "NULL",
    unit_of_measure: str = "NULL",
    code_list: str = "NULL",
    missing_values: str = "NULL",
) -> str:
    value_domain = f"struct({domain}, {unit_of_measure}, {code_list}, {missing_values})"
    return struct_expr(
        description=description,
        valid_period=valid_period,
        value_domain=f"CAST({value_domain} AS {VALUE_DOMAIN_SCHEMA})",
    )
