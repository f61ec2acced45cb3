"""Run all validation checks on a set of deliveries."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from regvault.functions.metadata import DEFAULT_LANGUAGE
from regvault.functions.sql import is_in
from regvault.operators.conflicts import count_conflicts, aggregate_lines_with_conflicts
from regvault.operators.descriptor_checks import (
    get_descriptor_findings,
    with_broken_rules,
)
from regvault.operators.lines import inspect_lines
from regvault.operators.profile import count_line_errors, unknown_codes
from regvault.operators.pseudonyms import ID_TYPE_COLUMNS
from regvault.operators.unit_types import with_unit_types
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.sources.deliveries import parse_descriptors
from regvault.sources.sealed import check_integrity, explode_chunk_lines, decrypt_chunks
from regvault.sources.tables import Tables

DATA_KINDS = ("plain", "sealed")
ALL_KINDS = (*DATA_KINDS, "metadata")

FINDINGS_SCHEMA = "delivery_id bigint, subject string, rule string, n bigint"


@dataclass(frozen=True)
class Scope:
    """The deliveries to process, filtered by `kinds` and by applying `select` to their descriptors.

    `wanted` is an optional semi-join filter with a subset of the columns of `deliveries`. It is
    applied first, so only the descriptors of matching deliveries are parsed.
    """

    kinds: Collection[str] = ALL_KINDS
    select: Callable[[DataFrame], DataFrame] = lambda descriptors: descriptors
    language: str = DEFAULT_LANGUAGE
    wanted: DataFrame | None = None


@dataclass(frozen=True)
class Validation:
    """Validation result: checked descriptors, findings, delivery lines and line statistics.

    `findings` has, per delivery, the `subject` checked, the `rule` violated and the count (`n`).
    It never contains identifiers or values. `lines` and `tally` (the line statistics) are None
    when the scope includes no data kinds.
    """

    descriptors: DataFrame
    findings: DataFrame
    lines: DataFrame | None = None
    tally: DataFrame | None = None


def load_parsed_descriptors(
    tables: Tables, kinds: Collection[str] = ALL_KINDS
) -> DataFrame:
    """Load and parse the descriptors of deliveries of the given kinds."""
    return parse_descriptors(tables.deliveries.where(is_in("kind", kinds)))


def load_typed_descriptors(
    tables: Tables, kinds: Collection[str] = ALL_KINDS, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Load parsed descriptors and look up their unit types."""
    return with_unit_types(
        load_parsed_descriptors(tables, kinds), tables.unit_types, language
    )


def load_checked_descriptors(
    tables: Tables, kinds: Collection[str] = ALL_KINDS, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Load typed descriptors and add the validation rules that each one violates."""
    return with_broken_rules(load_typed_descriptors(tables, kinds, language), language)


def load_plain_lines(tables: Tables, condition: str = "true") -> DataFrame:
    """Load the inspected lines of plain deliveries whose parsed descriptor matches `condition`."""
    descriptors = load_parsed_descriptors(tables, ["plain"]).where(condition)
    return inspect_lines(tables.delivery_lines, descriptors)


def load_plain_lines_with_id_types(tables: Tables, *extra_columns: str) -> DataFrame:
    """Load the inspected lines of all plain deliveries, with the id types for pseudonymization."""
    descriptors = load_typed_descriptors(tables, ["plain"])
    return inspect_lines(
        tables.delivery_lines, descriptors, *ID_TYPE_COLUMNS, *extra_columns
    )


def validate(tables: Tables, scope: Scope) -> Validation:
    """Validate the deliveries in scope. All checks share a single pass over their lines."""
    kinds, scoped_tables = scope.kinds, tables
    if scope.wanted is not None:
        deliveries = tables.deliveries.join(
            scope.wanted, scope.wanted.columns, "left_semi"
        )
        scoped_tables = tables.having(deliveries=deliveries)
    descriptors = materialize(
        scope.select(load_checked_descriptors(scoped_tables, kinds, scope.language))
    )
    finding_dfs = [
        get_descriptor_findings(descriptors).selectExpr("*", "'descriptor' AS subject")
    ]
    if not set(kinds) & set(DATA_KINDS):
        return Validation(descriptors, finding_dfs[0].selectExpr("*", "bigint(1) AS n"))

    line_dfs = []
    if "plain" in kinds:
        line_dfs.append(tables.delivery_lines.selectExpr("*", "'plain' AS kind"))
    if "sealed" in kinds:
        sealed_ids = descriptors.where("kind = 'sealed'").selectExpr("delivery_id")
        # Deduplicate chunks before decrypting, so decrypted lines are never written to disk.
        chunks = tables.sealed_chunks.join(sealed_ids, "delivery_id", "left_semi")
        decrypted = decrypt_chunks(materialize(chunks.distinct()), tables.deliveries)
        line_dfs.append(
            explode_chunk_lines(decrypted).selectExpr("*", "'sealed' AS kind")
        )
        finding_dfs.append(
            check_integrity(decrypted, sealed_ids).selectExpr("*", "'seal' AS subject")
        )

    lines = union_by_name(*line_dfs)
    inspected = inspect_lines(lines, descriptors, n_descriptors=descriptors.count())
    aggregated = materialize(aggregate_lines_with_conflicts(inspected))
    line_stats = aggregated.where("faults IS NOT NULL")
    conflicts = count_conflicts(aggregated)
    empty_deliveries = descriptors.where("kind = 'plain'").join(
        line_stats, "delivery_id", "left_anti"
    )
    finding_dfs += [
        empty_deliveries.selectExpr(
            "delivery_id", "'delivery' AS subject", "'no_lines' AS rule"
        ),
        count_line_errors(line_stats).selectExpr("*", "'line' AS subject"),
        conflicts.selectExpr("*", "'unit' AS subject"),
        unknown_codes(line_stats, descriptors).selectExpr(
            "delivery_id", "'value' AS subject", "'unknown_code' AS rule"
        ),
    ]
    findings = aggregate_by(
        union_by_name(*finding_dfs),
        ["delivery_id", "subject", "rule"],
        "sum(coalesce(n, 1)) AS n",
    )
    return Validation(descriptors, findings, lines, line_stats)


def summarize_validation(findings: DataFrame, line_stats: DataFrame) -> DataFrame:
    """Return one row per data delivery with its line count, error counts and `accepted` flag."""
    checks = {
        "descriptor_errors": "subject = 'descriptor'",
        "row_errors": "subject = 'line'",
        "duplicate_keys": "rule = 'duplicate'",
        "overlapping_lines": "rule = 'overlap'",
        "unknown_codes": "rule = 'unknown_code'",
    }
    return aggregate_by(
        union_by_name(findings, line_stats.selectExpr("delivery_id", "n_lines")),
        ["delivery_id"],
        "coalesce(sum(n_lines), 0) AS n_lines",
        *(
            f"sum(IF({condition}, n, 0)) AS {name}"
            for name, condition in checks.items()
        ),
        "count(rule) = 0 AS accepted",
    )
