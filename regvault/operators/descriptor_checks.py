"""Validation rules that a delivered descriptor must pass before downstream processing."""

from pyspark.sql import DataFrame

from regvault.functions.metadata import DATA_TYPES, DEFAULT_LANGUAGE, localized_text
from regvault.functions.parsing import to_epoch_day
from regvault.functions.sql import true_condition_names, is_in

TEMPORALITIES = ["FIXED", "STATUS", "ACCUMULATED", "EVENT"]

CODES = "measure.value_domain.code_list"
SENTINELS = "measure.value_domain.sentinel_and_missing_values"


def with_broken_rules(
    descriptors: DataFrame, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Add `broken_rules` to descriptors whose unit types have already been resolved."""
    rules = {
        "temporality": f"NOT {is_in('temporality', TEMPORALITIES)}",
        "missing_field": """descriptor.sensitivity_level IS NULL
            OR descriptor.subject_fields IS NULL
            OR get(descriptor.identifier_variables, 0) IS NULL
            OR measure IS NULL OR revision IS NULL""",
        "unit_type": """exists(identifier_units, unit -> unit IS NULL)
            OR measure.unit_type IS NOT NULL AND measure_unit IS NULL""",
        "data_type": f"""measure IS NOT NULL AND measure.unit_type IS NULL
            AND NOT {is_in("measure.data_type", DATA_TYPES)}""",
        "code_list": f"coded AND ({_has_invalid_code_list()})",
        "language": _is_missing_translation(language),
    }
    violations = (
        f"IF(descriptor IS NULL, array('unreadable'), {true_condition_names(rules)})"
    )
    return descriptors.selectExpr("*", f"{violations} AS broken_rules")


def get_descriptor_findings(descriptors: DataFrame) -> DataFrame:
    """Return one row per delivery and `rule` that its descriptor violates."""
    return descriptors.selectExpr("delivery_id", "explode(broken_rules) AS rule")


def filter_valid_descriptors(descriptors: DataFrame) -> DataFrame:
    """Return the descriptors that pass all validation rules."""
    return descriptors.where("size(broken_rules) = 0")


def _has_invalid_code_list() -> str:
    first_day = to_epoch_day("item.valid_from")
    last_day = to_epoch_day("item.valid_until")
    return f"""size({CODES}) = 0
        OR exists({SENTINELS}, item -> item.code IS NULL)
        OR exists({CODES}, item -> item.code IS NULL OR {first_day} IS NULL
            OR item.valid_until IS NOT NULL AND coalesce({last_day} < {first_day}, true))"""


def _is_missing_translation(language: str) -> str:
    def is_missing(texts: str) -> str:
        return f"{localized_text(texts, language)} IS NULL"

    def is_untranslated(texts: str) -> str:
        return f"({texts} IS NOT NULL AND {is_missing(texts)})"

    temporal_end = "descriptor.data_revision.temporal_end"
    missing_in_domain = f"""CASE WHEN measure.unit_type IS NOT NULL THEN false
        WHEN coded THEN exists({CODES}, item -> {is_missing("item.category_title")})
            OR exists({SENTINELS}, item -> {is_missing("item.category_title")})
        ELSE {is_missing("measure.value_domain.description")}
            OR {is_untranslated("measure.value_domain.measurement_unit_description")} END"""
    return f"""{is_missing("descriptor.population_description")}
        OR exists(descriptor.subject_fields, subject -> {is_missing("subject")})
        OR {temporal_end} IS NOT NULL AND {is_missing(f"{temporal_end}.description")}
        OR measure IS NOT NULL
            AND ({is_missing("measure.name")} OR {is_untranslated("measure.description")}
                OR {missing_in_domain})"""
