"""Tests for code paths specific to large or skewed data, triggered with low thresholds."""

import re
from itertools import accumulate, combinations
from random import Random

import pytest

from regvault.functions.sql import scan_left
from regvault.operators import profile, research
from regvault.operators.conflicts import count_conflicts, aggregate_lines_with_conflicts
from regvault.operators.graphs import (
    find_connected_components,
    compute_successor_chains,
)
from regvault.operators.ledger import assign_versions
from regvault.operators.overlap import compute_population_overlap
from regvault.operators.pseudonyms import pseudonymize_ids
from regvault.plans.validation import load_plain_lines, load_plain_lines_with_id_types
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import (
    BLOCK_COLUMN,
    split_large_groups,
    with_running_aggregate,
)
from regvault.schemas import TABLE_SCHEMAS
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
    settings,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def lopsided(spark, make_tables):
    """Yield skewed tables with one hot (delivery, identifier) key and one hot (file, unit) key."""
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        pseudonyms=[("001", "PERSON_NO", 1)] * 2,
        deliveries=[
            samples.delivery(n, samples.descriptor("EVENT")) for n in range(1, 20)
        ],
        delivery_lines=samples.lines(
            1, *(f"001;{n};2020-01-01;;" for n in range(30_000))
        ),
    )
    observations_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id > 99, 's', string(id)) AS store",
        "if(id > 99, 'A__1_0', string(id)) AS path",
        "1L AS unit_id",
        "string(id) AS value",
        "0S AS start_epoch_days",
        "0S AS stop_epoch_days",
    )
    observations_df.write.mode("append").parquet(f"{source}/observations.parquet")
    with settings(spark, NO_BROADCAST_CONF):
        yield Tables(spark, source)


def assert_skew_join_applied(df, n_joins: int = 1) -> list:
    rows = df.collect()
    assert get_physical_plan(df).split("Initial Plan")[0].count("skew=true") >= n_joins
    return rows


def test_hot_delivery_uses_skew_join(lopsided):
    (line_stats,) = assert_skew_join_applied(
        profile.aggregate_lines(load_plain_lines(lopsided))
    )
    (overlaps,) = assert_skew_join_applied(
        count_conflicts(aggregate_lines_with_conflicts(load_plain_lines(lopsided)))
    )
    assert (line_stats.n_lines, overlaps.n) == (30_000, 29_999)


def test_hot_identifier_uses_skew_join(lopsided):
    lines_df = pseudonymize_ids(
        load_plain_lines_with_id_types(lopsided), lopsided.pseudonyms
    )
    rows = assert_skew_join_applied(
        lines_df.select("value", "unit_id_pseudonym"), n_joins=2
    )
    assert [row.unit_id_pseudonym for row in rows] == [1] * 30_000


def test_hot_file_uses_skew_join(spark, lopsided):
    pointers_df = create_df(
        spark, TABLE_SCHEMAS["data_pointers"], [("s", 1, 0, "A", "A__1_0")]
    )
    (row,) = assert_skew_join_applied(
        research.get_values_on_day(pointers_df, lopsided.observations, 0)
    )
    assert row.value == "9999"


def test_hot_link_target_uses_skew_join(spark, lopsided):
    links_df = spark.range(30_000, numPartitions=8).selectExpr(
        "'L' AS path", "id AS unit_id", "string(if(id > 99, 1, id)) AS value"
    )
    targets_df = spark.range(100).selectExpr(
        "'T' AS path", "id AS unit_id", "'x' AS value"
    )
    observations_df = links_df.union(targets_df).selectExpr(
        "*", "'s' AS store", "0S AS start_epoch_days", "0S AS stop_epoch_days"
    )
    columns = ["store", "name", "path", "temporality", "unit_type", "linked_type"]
    dataset_rows = [
        ("s", "L", "L", "EVENT", "P", "P"),
        ("s", "T", "T", "FIXED", "P", None),
    ]
    datasets_df = create_df(
        spark, ", ".join(f"{name} string" for name in columns), dataset_rows
    )
    linked_df = research.follow_links(datasets_df, materialize(observations_df))
    assert len(assert_skew_join_applied(linked_df)) == 30_000
    assert re.search(r"skew=true\) \[[^]]*linked_id", get_physical_plan(linked_df))


def test_running_aggregates_carry_across_blocks(spark):
    rng = Random(3)
    values = {
        key: [rng.randint(-9, 99) for _ in range(n)]
        for key, n in [("a", 500), ("b", 3)]
    }
    rows = [
        (key, *indexed_value)
        for key in values
        for indexed_value in enumerate(values[key])
    ]
    blocks_df = split_large_groups(
        create_df(spark, "key string, pos int, x int", rows), ["key"], ["pos"], limit=50
    )
    running_sum_df = with_running_aggregate(
        blocks_df, ["key"], ["pos"], "sum", total="x"
    )
    result_df = with_running_aggregate(
        running_sum_df, ["key"], ["pos"], "max", peak="x"
    )

    assert (
        blocks_df.groupBy(BLOCK_COLUMN).count().selectExpr("max(count)").first()[0]
        < 150
    )
    assert_same_rows(
        to_multiset(result_df, "key", "pos", "total", "peak"),
        [
            (key, pos, *aggregates)
            for key, series in values.items()
            for pos, aggregates in enumerate(
                zip(accumulate(series), accumulate(series, max))
            )
        ],
    )


def test_scan_left_returns_all_intermediate_states_for_long_arrays(spark):
    series = [list(range(length)) for length in (0, 1, 99, 100, 101, 250)]
    prefix_sums_expr = scan_left("items", "7", lambda acc, item: f"{acc} + {item}")
    arrays_df = create_df(spark, "items array<int>", [(items,) for items in series])
    expected = [(tuple(accumulate(items, initial=7)),) for items in series]
    assert_same_rows(to_multiset(arrays_df.selectExpr(prefix_sums_expr)), expected)


def test_assigns_versions_across_blocks(spark):
    update_types = Random(4).choices(["MAJOR", "MINOR", "PATCH"], [1, 8, 20], k=300)
    expected, version = [], (3, 9, 9)
    for update_type in update_types:
        bump_index = ["MAJOR", "MINOR", "PATCH"].index(update_type)
        version = (*version[:bump_index], version[bump_index] + 1, 0, 0)[:3]
        expected.append((len(expected), *version))
    releases_df = create_df(
        spark, "pos int, update_type string", list(enumerate(update_types))
    ).selectExpr(
        "*", "'s' AS store", "struct(3 AS major, 9 AS minor, 9 AS patch) AS latest"
    )
    versioned_df = assign_versions(
        split_large_groups(releases_df, ["store"], ["pos"], limit=10), "pos"
    )
    assert_same_rows(
        to_multiset(versioned_df, "pos", "major", "minor", "patch"), expected
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_match_with_and_without_contraction(spark, links_per_task):
    rng = Random(5)
    chain = rng.sample(range(-100, 900), 150)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])]
    edges += [("star", 500, leaf) for leaf in range(400, 520)]
    edges += [("mixed", rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [("lone", 2**62, 2**62)] * 2

    components = {}
    for graph, a, b in edges:
        merged = components.get((graph, a), {a}) | components.get((graph, b), {b})
        components.update({(graph, node): merged for node in merged})
    edges_df = create_df(spark, "graph string, a bigint, b bigint", edges)
    assert_same_rows(
        to_multiset(find_connected_components(edges_df, ["graph"], links_per_task)),
        [
            (*node_key, min(component), len(component))
            for node_key, component in components.items()
        ],
    )


def test_successor_chains_traverse_full_cycle(spark):
    cycle_length = 21
    entries = [
        samples.entry(
            str(n),
            temporal_end={
                "description": "",
                "successors": [str((n + 1) % cycle_length)],
            },
        )
        for n in range(cycle_length)
    ]
    chains_df = compute_successor_chains(
        create_df(spark, TABLE_SCHEMAS["catalog_entries"], entries)
    )
    assert_same_rows(
        to_multiset(chains_df, "name", "successor", "hops"),
        [
            (str(n), str((n + hops) % cycle_length), hops)
            for n in range(cycle_length)
            for hops in range(1, cycle_length)
        ],
    )


def test_population_overlap_is_summed_across_blocks(spark):
    rng = Random(6)
    populations = {f"D{n}": {-1, *rng.sample(range(60), n)} for n in range(25)}
    datasets = [("s", name, name, "PERSON") for name in populations]
    rows = [("s", name, unit) for name, units in populations.items() for unit in units]
    overlaps_df = compute_population_overlap(
        create_df(
            spark, "store string, name string, path string, unit_type string", datasets
        ),
        create_df(spark, TABLE_SCHEMAS["observations"], rows * 2),
        cells_per_block=100,
    )
    assert_same_rows(
        to_multiset(overlaps_df, "name_a", "name_b", "n_a", "n_shared"),
        [
            (a, b, len(populations[a]), len(populations[a] & populations[b]))
            for a, b in combinations(sorted(populations), 2)
        ],
    )
