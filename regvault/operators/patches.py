"""Validate and apply metadata patches, which may change descriptive text but not semantics."""

from pyspark.sql import DataFrame

from regvault.functions.metadata import (
    ENTRY_STRUCT,
    is_described,
    is_enumerated,
    get_unit_type,
)
from regvault.functions.sql import evaluate_once, true_condition_names, struct_expr
from regvault.functions.versions import DATASET_KEY
from regvault.schemas import ENTRY_FIELDS, PERIOD_SCHEMA

SEMANTICS_TYPE = f"""struct<
    temporality string, language_code string, n_attributes int, sensitivity_level string,
    key_type string, data_type string, format string, variable_role string, name string,
    periods array<struct<kind string, span {PERIOD_SCHEMA}, missing_values array<string>, codes string>>>
"""


def semantics_expr(entry: str) -> str:
    """Build a compact struct of the fields a patch must not change, excluding the unit type.

    Two entries have equal semantics if and only if `broken_rules` reports no violation other
    than a changed identifier. Applying a patch never changes the semantics.
    """
    measure = f"{entry}.measure_variable"
    enumerated_period = struct_expr(
        kind="'enumerated'",
        span="period.valid_period",
        missing_values="period.value_domain.missing_values",
        codes="sha2(to_json(sort_array(period.value_domain.code_list.code)), 256)",
    )
    non_enumerated_period = struct_expr(
        kind=f"IF({is_described('period.value_domain')}, 'described', 'invalid')",
        span="NULL",
        missing_values="NULL",
        codes="NULL",
    )
    periods = f"""transform({measure}.represented_variables,
        period -> IF({is_enumerated("period.value_domain")}, {enumerated_period}, {non_enumerated_period}))"""
    return struct_expr(
        temporality=f"{entry}.temporality",
        language_code=f"{entry}.language_code",
        n_attributes=f"size({entry}.attribute_variables)",
        sensitivity_level=f"{entry}.sensitivity_level",
        key_type=f"{measure}.key_type.name",
        data_type=f"{measure}.data_type",
        format=f"{measure}.format",
        variable_role=f"{measure}.variable_role",
        name=f"IF({measure}.key_type IS NULL, {measure}.name, NULL)",
        periods=f"IF({measure}.key_type IS NULL, {periods}, NULL)",
    )


def broken_rules(old: str, new: str, old_unit_type: str, new_unit_type: str) -> str:
    """Build an expression listing the rules violated by changing semantics from `old` to `new`."""

    def fields_differ(*fields: str) -> str:
        return " OR ".join(f"NOT {old}.{field} <=> {new}.{field}" for field in fields)

    def any_period_matches(predicate: str) -> str:
        return f"""size({old}.periods) = size({new}.periods)
            AND array_contains(zip_with({old}.periods, {new}.periods, (a, b) -> {predicate}), true)"""

    def code_lists_differ(field: str) -> str:
        return any_period_matches(
            f"a.kind = 'enumerated' AND b.kind = 'enumerated' AND NOT a.{field} <=> b.{field}"
        )

    return true_condition_names(
        {
            "temporality": fields_differ("temporality", "language_code"),
            "attributes": fields_differ("n_attributes"),
            "sensitivity": fields_differ("sensitivity_level"),
            "key_type": fields_differ("key_type"),
            "measure": f"""{fields_differ("data_type", "format", "variable_role")}
                OR {old}.name != {new}.name""",
            "period_count": f"array_size({old}.periods) != array_size({new}.periods)",
            "period_span": code_lists_differ("span"),
            "missing_values": code_lists_differ("missing_values"),
            "codes": code_lists_differ("codes"),
            "domain_kind": any_period_matches("a.kind != b.kind"),
            "identifier": f"{old_unit_type} != {new_unit_type}",
        }
    )


def sort_by_code(code_list: str) -> str:
    """Build an expression that stably sorts a code list by code, in code point order."""
    indexed_items = (
        f"transform({code_list}, (item, i) -> struct(item.code, i, item.category))"
    )
    return f"transform(sort_array({indexed_items}), item -> struct(item.category, item.code))"


def merge_entry(released: str, patch: str) -> str:
    """Build an expression that merges a valid patch's descriptive text into the released entry."""
    fields = {field: f"{released}.{field}" for field in ENTRY_FIELDS}
    for field in ("population_description", "subject_fields", "temporal_end"):
        fields[field] = f"{patch}.{field}"
    fields["identifier_variables"] = f"slice({released}.identifier_variables, 1, 1)"
    fields["measure_variable"] = _merge_measure(
        f"{released}.measure_variable", f"{patch}.measure_variable"
    )
    return struct_expr(**fields)


def join_patches_to_entries(
    patches: DataFrame, current_entries: DataFrame
) -> DataFrame:
    """Join each `patch` to its `released` entry and list any violations in `broken_rules`."""
    joined = patches.selectExpr(
        "delivery_id", *DATASET_KEY, f"{ENTRY_STRUCT} AS patch"
    ).join(
        current_entries.selectExpr(*DATASET_KEY, f"{ENTRY_STRUCT} AS released"),
        DATASET_KEY,
    )
    violations = broken_rules(
        "old_meaning",
        "new_meaning",
        get_unit_type("released.identifier_variables"),
        get_unit_type("patch.identifier_variables"),
    )
    return joined.selectExpr(
        "*",
        evaluate_once(
            old_meaning=semantics_expr("released"), new_meaning=semantics_expr("patch")
        ),
    ).selectExpr(
        "* EXCEPT (old_meaning, new_meaning)", evaluate_once(broken_rules=violations)
    )


def apply_patches(joined_patches: DataFrame) -> DataFrame:
    """Filter out invalid patches and add the full merged `entry` to the remaining rows."""
    return joined_patches.where("size(broken_rules) = 0").selectExpr(
        "*", evaluate_once(entry=merge_entry("released", "patch"))
    )


def get_code_label_changes(patched: DataFrame) -> DataFrame:
    """Return the old and new label of every code in the entries merged by `apply_patches`."""
    old_codes = sort_by_code("old.value_domain.code_list")
    label_pair = struct_expr(
        code="a.code", old_category="a.category", category="b.category"
    )
    labels_by_period = f"""zip_with(
        released.measure_variable.represented_variables,
        entry.measure_variable.represented_variables,
        (old, new) -> zip_with({old_codes}, new.value_domain.code_list, (a, b) -> {label_pair}))"""
    return (
        patched.where("patch.measure_variable.key_type IS NULL")
        .selectExpr("delivery_id", f"posexplode({labels_by_period}) AS (period, pairs)")
        .selectExpr("delivery_id", "period", "posexplode(pairs) AS (place, pair)")
        .selectExpr(
            "delivery_id", "period + 1 AS period_no", "place + 1 AS pos", "pair.*"
        )
    )


def _merge_measure(released: str, patch: str) -> str:
    """Merge a measure variable, using the patch's equivalent value domains unless it is keyed."""
    patch_domain = f"get({patch}.represented_variables, period_no).value_domain"
    merged_domain = struct_expr(
        description=f"{patch_domain}.description",
        unit_of_measure=f"{patch_domain}.unit_of_measure",
        code_list=sort_by_code(f"{patch_domain}.code_list"),
        missing_values="period.value_domain.missing_values",
    )
    period = struct_expr(
        description=f"get({patch}.represented_variables, 0).description",
        valid_period="period.valid_period",
        value_domain=f"IF({released}.key_type IS NULL, {merged_domain}, period.value_domain)",
    )
    return struct_expr(
        name=f"{released}.name",
        label=f"{patch}.label",
        not_pseudonym=f"{released}.not_pseudonym",
        data_type=f"{released}.data_type",
        format=f"{released}.format",
        variable_role=f"{released}.variable_role",
        key_type=f"{patch}.key_type",
        represented_variables=f"""transform({released}.represented_variables,
            (period, period_no) -> {period})""",
    )
