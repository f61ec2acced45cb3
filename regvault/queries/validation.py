"""Queries that validate deliveries before anything is built from them."""

from pyspark.sql import DataFrame, SparkSession

from regvault.functions.versions import DATASET_KEY, FILE_KEY
from regvault.operators import profile, transitions
from regvault.operators.catalog import current_pointers, file_sizes
from regvault.operators.conflicts import duplicate_keys, overlapping_lines
from regvault.operators.descriptor_checks import (
    get_descriptor_findings,
    filter_valid_descriptors,
)
from regvault.operators.lines import (
    get_invalid_lines,
    inspect_lines,
    filter_valid_lines,
)
from regvault.plans.validation import (
    FINDINGS_SCHEMA,
    Scope,
    load_checked_descriptors,
    load_parsed_descriptors,
    load_plain_lines,
    validate,
    summarize_validation,
)
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup
from regvault.sources.output import Output
from regvault.sources.tables import Tables


def check_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations in the delivered descriptors."""
    return get_descriptor_findings(load_checked_descriptors(Tables(spark, data_dir)))


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all line-level rule violations in plain deliveries, omitting the line content."""
    invalid_lines = get_invalid_lines(load_plain_lines(Tables(spark, data_dir)))
    return invalid_lines.selectExpr("delivery_id", "line_no", "explode(rules) AS rule")


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys: by unit in FIXED deliveries, by unit and date in STATUS deliveries."""
    return duplicate_keys(load_plain_lines(Tables(spark, data_dir))).selectExpr(
        "delivery_id",
        "first_line_no",
        "unit_id",
        "string(date_from_unix_date(start_day)) AS start",
        "n_lines",
        "last_line_no",
    )


def check_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find EVENT and ACCUMULATED delivery lines that overlap an earlier period of the same unit."""
    return overlapping_lines(load_plain_lines(Tables(spark, data_dir)))


def check_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in coded deliveries that are missing from their code list."""
    tables = Tables(spark, data_dir)
    line_stats = profile.aggregate_lines(load_plain_lines(tables, "coded"))
    return profile.unknown_codes(line_stats, load_parsed_descriptors(tables, ["plain"]))


def check_code_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed codes used outside their validity period. These warnings never fail a build."""
    tables = Tables(spark, data_dir)
    coded_descriptors = materialize(
        filter_valid_descriptors(load_checked_descriptors(tables, ["plain"])).where(
            "coded"
        )
    )
    return profile.find_codes_outside_validity(
        inspect_lines(tables.delivery_lines, coded_descriptors), coded_descriptors
    )


def validate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one validation result per plain delivery and write all findings to `findings`."""
    output = Output.at(spark, output_dir)
    validation = validate(Tables(spark, data_dir), Scope(["plain"]))
    output.replace(findings=validation.findings)
    return summarize_validation(
        output.read("findings", FINDINGS_SCHEMA), validation.tally
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per delivery and rule for all delivery kinds, as a report for producers."""
    return validate(Tables(spark, data_dir), Scope()).findings


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric delivery's quantiles to help detect a wrong unit or scale."""
    return profile.compute_value_quantiles(load_plain_lines(Tables(spark, data_dir)))


def score_unusual_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a STATUS delivery's code transition probabilities from the data it replaces."""
    tables = Tables(spark, data_dir)
    current_files = current_pointers(tables.releases, tables.data_pointers).join(
        file_sizes(tables.observations), FILE_KEY, "left_semi"
    )
    replacements = materialize(
        load_parsed_descriptors(tables, ["plain"])
        .where("temporality = 'STATUS' AND coded")
        .selectExpr(
            "delivery_id",
            "store",
            "dataset AS name",
            "temporality",
            "coded",
            "value_type",
        )
        .join(current_files, DATASET_KEY)
    )
    released_observations = join_lookup(
        tables.observations, replacements, FILE_KEY, "left_semi"
    )
    lines = filter_valid_lines(inspect_lines(tables.delivery_lines, replacements))
    delivered_transitions = transitions.count_transitions(
        lines.selectExpr("*", "start_day AS day"), ["delivery_id"]
    ).join(replacements.selectExpr("delivery_id", *FILE_KEY), "delivery_id")
    return transitions.score_transitions(
        delivered_transitions,
        materialize(transitions.learn_transitions(released_observations)),
    ).selectExpr(
        "delivery_id",
        "from_value",
        "to_value",
        "n_delivered",
        "n_released",
        "probability",
    )
