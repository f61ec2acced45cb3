"""Row diff parallelism scales with the row count, regardless of input partitioning."""

import re

from regvault.operators import diffs
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
)


def test_single_partition_input_is_repartitioned_by_row_count(spark, monkeypatch):
    def make_observations(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "'s' AS store",
            "'p' AS path",
            "id DIV 4 AS unit_id",
            "string(id DIV 2) AS value",
            "0S AS start_epoch_days",
            "smallint(NULL) AS stop_epoch_days",
        )

    monkeypatch.setattr(diffs, "ROWS_PER_COUNT", 100)
    comparisons_df = create_df(
        spark, "store string, path string, name string", [("s", "p", "A")]
    )
    new_df = make_observations(400, 2400).selectExpr("*", "'A' AS name")
    diff_df = diffs.compare_rows(
        comparisons_df, ["name"], new_df, make_observations(0, 2000)
    )
    assert re.search(r"hashpartitioning\(lot#\w+, 20\)", get_physical_plan(diff_df))
    assert_same_rows(
        to_multiset(diff_df, *diffs.DIFF_COUNTS), [(1600, 400, 400, 100, 100)]
    )
