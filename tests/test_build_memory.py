"""Build tasks keep few delivery lines in memory. All identifiers are synthetic."""

import re

import pytest

from regvault.operators.lines import inspect_lines, reread_lines
from regvault.operators.pseudonyms import hint_hash_join_if_smaller
from regvault.plans import build, validation
from regvault.plans.mapping import Issuer
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import MAX_HASH_JOIN_ROWS, should_use_hash_join
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from tests.support import samples
from tests.support.samples import delivery, descriptor, make_keyed_measure, lines
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    get_physical_plan,
    settings,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
NO_BROADCAST_CONF = {BROADCAST_THRESHOLD_KEY: "-1", AQE_BROADCAST_THRESHOLD_KEY: "-1"}


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the intermediate tables that a build materializes."""
    captured_plans = []

    def materialize_spy(df, **options):
        captured_plans.append(get_physical_plan(df))
        return materialize(df, **options)

    for module in (build, validation):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return captured_plans


@pytest.fixture
def tables(spark, make_tables) -> Tables:
    """One delivery, with twenty lines for each of two units."""
    days = [f"{year}-01-01" for year in range(2000, 2020)]
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        pseudonyms=[("a", "PERSON_NO", 1), ("b", "PERSON_NO", 2)],
        deliveries=[delivery(1, descriptor("STATUS"))],
        delivery_lines=lines(
            1, *(f"{unit};x;{day};{day};" for unit in "ab" for day in days)
        ),
    )
    return Tables(spark, source)


def find_join_strategies(join_key: str, plans: list[str]) -> list[str]:
    return re.findall(rf"(\w+Join) \[[^]]*\b{join_key}#", "\n".join(plans))


@pytest.mark.parametrize(
    ("limits", "join"),
    [(NO_BROADCAST_CONF, "ShuffledHashJoin"), ({}, "BroadcastHashJoin")],
)
def test_lines_are_hash_joined_to_descriptors(spark, tables, plans, limits, join):
    with settings(spark, limits):
        prepared = build.prepare_build(tables)
    assert find_join_strategies("kind", plans) == [join] * 2
    assert_same_rows(
        to_multiset(prepared.outcomes, "status", "n_rows"), [("built", 40)]
    )


def test_hash_join_is_used_only_between_broadcast_threshold_and_row_limit(spark):
    lookup_df = spark.range(1000)
    with settings(spark, NO_BROADCAST_CONF):
        assert should_use_hash_join(lookup_df, 3 * MAX_HASH_JOIN_ROWS, n_partitions=3)
        assert not should_use_hash_join(
            lookup_df, 3 * MAX_HASH_JOIN_ROWS + 1, n_partitions=3
        )
    for threshold_key in NO_BROADCAST_CONF:
        with settings(spark, NO_BROADCAST_CONF | {threshold_key: "1m"}):
            assert not should_use_hash_join(lookup_df, 1000)


@pytest.mark.parametrize("read", [inspect_lines, reread_lines])
def test_join_strategies_agree_on_edge_case_lines(spark, make_tables, read):
    line = "a;x;;2020-01-01;"
    source = make_tables(
        deliveries=[delivery(n, descriptor()) for n in (1, 2, 2, 3, None)],
        delivery_lines=[
            *(
                (1, line_no, line)
                for line_no in (None, -5, 0, 1, 1, *range(0, 10**6, 4096), 2**62)
            ),
            *((2, 1, text) for text in (line, "", None)),
            (4, 1, line),
            (None, 1, line),
        ],
    )
    tables = Tables(spark, source)
    descriptors_df = materialize(validation.load_parsed_descriptors(tables))
    with settings(spark, NO_BROADCAST_CONF):
        hash_joined_df = read(tables.delivery_lines, descriptors_df, n_descriptors=5)
        assert "ShuffledHashJoin" in get_physical_plan(hash_joined_df)
        assert_same_rows(
            to_multiset(hash_joined_df),
            to_multiset(read(tables.delivery_lines, descriptors_df)),
        )


@pytest.mark.parametrize(
    ("is_issued", "key", "new"), [(True, "identifier", 9), (False, "used", None)]
)
def test_lines_are_hash_joined_to_smaller_mapping(
    spark, tables, make_tables, plans, is_issued, key, new
):
    make_tables(
        pseudonyms=[("a", "PERSON_NO", 1), (None, "PERSON_NO", 3), ("new", None, 4)],
        deliveries=[
            delivery(2, descriptor(measure=make_keyed_measure("FAMILY"))),
            delivery(3, descriptor(unit="TOWN")),
        ],
        delivery_lines=[*lines(2, "new;a;;2020-01-01;"), *lines(3, "a;x;;2020-01-01;")],
    )
    issuer = Issuer.from_provider(
        Output.at(spark, None), lambda _, ids: dict.fromkeys(ids, 9)
    )
    with settings(spark, NO_BROADCAST_CONF):
        prepared = build.prepare_build(tables, issuer=issuer if is_issued else None)
    assert find_join_strategies(key, plans) == ["ShuffledHashJoin"]
    assert_same_rows(
        to_multiset(
            prepared.rows, "delivery_id", "unit_id_pseudonym", "plain_id", "value_long"
        ),
        [
            *[(1, 1, None, None), (1, 2, None, None)] * 20,
            (2, new, None, 1),
            (3, None, "a", None),
        ],
    )


def test_skips_hash_join_hint_when_mapping_is_as_large_as_lines(spark, tables):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            hint_hash_join_if_smaller(tables.pseudonyms, n_pairs=2, n_lines=2)
            is tables.pseudonyms
        )


def test_large_delivery_is_spread_across_partitions(spark, tables):
    descriptors_df = materialize(validation.load_parsed_descriptors(tables))
    lines_df = spark.range(400_000, numPartitions=1).selectExpr(
        "1L AS delivery_id",
        "id AS line_no",
        "id || ';x;2020-01-01;2020-01-01;' AS line",
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        inspected_df = inspect_lines(lines_df, descriptors_df, n_descriptors=1)
        rows_per_partition = to_multiset(
            inspected_df.selectExpr("spark_partition_id()")
        )
    assert rows_per_partition.total() == 400_000
    assert max(rows_per_partition.values()) < 200_000
