"""Tests that filters are pushed down to large tables and a build scans its lines only twice."""

import re

import pytest

from regvault.plans import build, validation
from regvault.queries import get_standalone_queries
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import build_pushdown_filter
from regvault.sources.tables import Tables
from regvault.streaming.ingest import get_batch_tables
from tests.support.tables import get_physical_plan, settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_pushed_filters(df, table: str) -> list[str]:
    return re.findall(
        rf"FileScan .*/{table}\.parquet.*PushedFilters: (.*), Read",
        get_physical_plan(df),
    )


@pytest.mark.parametrize(
    ("name", "condition", "table", "pushed"),
    [
        ("read_store_as_of", "store = 'x'", "observations", "EqualTo(store,x)"),
        ("values_on_date", "store = 'x'", "observations", "EqualTo(store,x)"),
        ("check_rows", "delivery_id = 5", "delivery_lines", "EqualTo(delivery_id,5)"),
    ],
)
def test_result_filter_is_pushed_down_to_scan(
    spark, sample_dir, name, condition, table, pushed
):
    result_df = get_standalone_queries()[name](spark, sample_dir)
    (filters,) = get_pushed_filters(result_df.where(condition), table)
    assert pushed in filters


def test_batch_delivery_ids_are_pushed_down_to_scan(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    batch_df = spark.range(7, 10).selectExpr("id AS delivery_id")
    (filters,) = get_pushed_filters(
        get_batch_tables(tables, batch_df).delivery_lines, "delivery_lines"
    )
    assert "In(delivery_id, [7,8,9])" in filters
    assert (
        build_pushdown_filter(batch_df, "delivery_id", max_listed=2)
        == "delivery_id BETWEEN 7 AND 9"
    )


def test_build_scans_delivery_lines_twice(spark, sample_dir, monkeypatch):
    scans = []

    def materialize_spy(df, **options):
        scans.extend(get_pushed_filters(df, "delivery_lines"))
        return materialize(df, **options)

    for module in (build, validation):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    build.prepare_build(Tables(spark, sample_dir), validation.Scope(["plain"]))
    assert len(scans) == 2
