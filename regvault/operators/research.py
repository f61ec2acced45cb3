"""Research queries over released data that use only pseudonymized identifiers.

`datasets` always has `store`, `name` and `path`. Each function documents any other columns it needs.
"""

from pyspark.sql import DataFrame

from regvault.functions.parsing import FIRST_DAY, LAST_DAY
from regvault.functions.sql import evaluate_once, matches, struct_expr
from regvault.functions.versions import DATASET_KEY, FILE_KEY
from regvault.operators.catalog import join_observations
from regvault.operators.graphs import find_connected_components
from regvault.runtime.frames import aggregate_by
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup

POPULATION_KEY = ["store", "unit_type"]
UNIT_KEY = [*POPULATION_KEY, "unit_id"]

_NULL_DAY_SENTINEL = FIRST_DAY - 1


def get_values_on_day(
    datasets: DataFrame, observations: DataFrame, day: int
) -> DataFrame:
    """Return each unit's value per dataset as of `day`, resolving overlaps by latest start date."""
    active_observations = observations.where(
        f"""start_epoch_days IS NULL OR start_epoch_days <= {int(day)}
            AND (stop_epoch_days IS NULL OR stop_epoch_days >= {int(day)})"""
    )
    return aggregate_by(
        join_observations(datasets, active_observations),
        [*DATASET_KEY, "unit_id"],
        "max(struct(start_epoch_days, value)) AS winner",
    ).selectExpr(*DATASET_KEY, "unit_id", "winner.value", "winner.start_epoch_days")


def count_by_label(datasets: DataFrame, observations: DataFrame) -> DataFrame:
    """Count rows and distinct units by value, using the label valid on the observation date.

    `datasets` must include the `periods` of each measure. The period is looked up once per file
    and day, and the code lists are joined after aggregation.
    """
    group_keys = [*DATASET_KEY, "period_no", "value"]
    dated_rows = observations.where("value IS NOT NULL").selectExpr(
        "*", f"coalesce(start_epoch_days, stop_epoch_days, {_NULL_DAY_SENTINEL}) AS day"
    )
    day_periods = join_observations(
        materialize(_build_period_lookup(datasets)),
        dated_rows.select(*FILE_KEY, "day").distinct(),
    )
    counts = aggregate_by(
        join_lookup(
            dated_rows,
            day_periods.where("day BETWEEN first_day AND last_day"),
            [*FILE_KEY, "day"],
        ),
        group_keys,
        "count(*) AS n_rows",
        "count(DISTINCT unit_id) AS n_units",
    )
    return counts.join(_build_label_lookup(datasets), group_keys, "left").selectExpr(
        *group_keys,
        "category",
        "coalesce(is_missing, false) AS is_missing",
        "n_rows",
        "n_units",
    )


def follow_links(datasets: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each row of a link dataset to the FIXED properties of the unit it references.

    `datasets` must include `temporality`, `unit_type` and `linked_type` (the measure's key type).
    """
    links = datasets.selectExpr(
        *FILE_KEY, "name AS link_name", "linked_type AS unit_type"
    )
    targets = datasets.where("temporality = 'FIXED'").selectExpr(
        *FILE_KEY, "name AS target_name", "unit_type"
    )
    is_integer = matches("value", "0|-?[1-9][0-9]*")
    link_rows = join_observations(
        links.join(targets, POPULATION_KEY, "left_semi"), observations
    ).selectExpr(
        *UNIT_KEY,
        "link_name",
        "start_epoch_days",
        "stop_epoch_days",
        evaluate_once(linked_id=f"IF({is_integer}, try_cast(value AS bigint), NULL)"),
    )
    target_rows = join_observations(
        targets.join(links, POPULATION_KEY, "left_semi"), observations
    ).selectExpr(
        *POPULATION_KEY, "target_name", "unit_id AS linked_id", "value AS target_value"
    )
    return join_lookup(
        link_rows, target_rows, [*POPULATION_KEY, "linked_id"]
    ).selectExpr(
        "store",
        "link_name",
        "target_name",
        "unit_id",
        "start_epoch_days",
        "stop_epoch_days",
        "linked_id",
        "target_value",
    )


def find_linked_groups(datasets: DataFrame, observations: DataFrame) -> DataFrame:
    """Find connected components, such as families, among linked units of the same `unit_type`."""
    link_datasets = datasets.where("linked_type = unit_type").selectExpr(
        *FILE_KEY, "unit_type"
    )
    edges = join_observations(link_datasets, observations).selectExpr(
        *POPULATION_KEY,
        "unit_id AS a",
        evaluate_once(
            b=f"IF({matches('value', '[0-9]+')}, try_cast(value AS bigint), NULL)"
        ),
    )
    return find_connected_components(edges.where("b IS NOT NULL"), POPULATION_KEY)


def status_by_spell(datasets: DataFrame, observations: DataFrame) -> DataFrame:
    """Count units by status date, status and the spell (event interval) active on that date.

    `datasets` must include `temporality` and `unit_type`. To avoid a range join, each spell is
    first exploded into the unit's status days that it covers (at most 65,536). This allows an
    equi-join on unit and day that produces only the rows to be counted.
    """
    status_datasets = datasets.where("temporality = 'STATUS'")
    event_datasets = datasets.where("temporality = 'EVENT'")
    dated_rows = observations.where(
        "start_epoch_days IS NOT NULL AND value IS NOT NULL"
    )
    statuses = join_observations(
        status_datasets.join(event_datasets, POPULATION_KEY, "left_semi"), dated_rows
    ).selectExpr(
        *UNIT_KEY,
        "name AS status_name",
        "start_epoch_days AS status_day",
        "value AS status_value",
    )
    spells = join_observations(
        event_datasets.join(status_datasets, POPULATION_KEY, "left_semi"), dated_rows
    )
    status_days = aggregate_by(statuses, UNIT_KEY, "collect_set(status_day) AS days")
    spell_days = join_lookup(spells, status_days, UNIT_KEY).selectExpr(
        *UNIT_KEY,
        "name AS event_name",
        "value AS event_value",
        """explode(filter(days, day -> day >= start_epoch_days
            AND day <= coalesce(stop_epoch_days, day))) AS status_day""",
    )
    return aggregate_by(
        statuses.distinct().join(spell_days.distinct(), [*UNIT_KEY, "status_day"]),
        [
            "store",
            "status_name",
            "event_name",
            "status_day",
            "status_value",
            "event_value",
        ],
        "count(*) AS n_units",
    )


def _build_period_lookup(datasets: DataFrame) -> DataFrame:
    """Split the full date range into intervals, each with its first matching period number, or 0."""
    boundaries_expr = f"""array({_NULL_DAY_SENTINEL}, {FIRST_DAY}) || spans.start
        || transform(spans, span -> least(coalesce(span.stop, {LAST_DAY}), {LAST_DAY}) + 1)"""
    contains_day = (
        f"day >= greatest(span.start, {FIRST_DAY}) AND day <= coalesce(span.stop, day)"
    )
    interval_expr = struct_expr(
        first_day="day",
        last_day=f"coalesce(get(edges, i + 1) - 1, {LAST_DAY})",
        period_no=f"int(array_position(transform(spans, span -> {contains_day}), true))",
    )
    return (
        datasets.selectExpr(*FILE_KEY, "name", "periods.valid_period AS spans")
        .selectExpr(
            "*",
            f"sort_array(array_distinct(array_compact({boundaries_expr}))) AS edges",
        )
        .selectExpr(
            *FILE_KEY, "name", f"inline(transform(edges, (day, i) -> {interval_expr}))"
        )
    )


def _build_label_lookup(datasets: DataFrame) -> DataFrame:
    """Return the first `category` and the `is_missing` flag for each value listed in a period."""
    code_list_expr = """transform(period.value_domain.code_list,
        (item, i) -> struct(item.code AS value, item.category, i AS pos))"""
    missing_values_expr = """transform(period.value_domain.missing_values,
        code -> struct(code AS value, NULL AS category, NULL AS pos))"""
    periods = datasets.selectExpr(
        *DATASET_KEY, "posexplode(periods) AS (place, period)"
    )
    period_codes = periods.selectExpr(
        *DATASET_KEY,
        "place + 1 AS period_no",
        f"inline(coalesce({code_list_expr}, array()) || coalesce({missing_values_expr}, array()))",
    )
    return aggregate_by(
        period_codes,
        [*DATASET_KEY, "period_no", "value"],
        "min_by(category, pos) AS category",
        "bool_or(pos IS NULL) AS is_missing",
    )
