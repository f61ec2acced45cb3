"""Task and broadcast sizes stay bounded as tables grow."""

import pyarrow as pa
import pyarrow.parquet as pq

from regvault.sources.data_files import repartition_by_dataset
from regvault.sources.store_folders import read_parquet_files
from tests.support.tables import create_df, get_physical_plan


def make_data_file(spark, folder, n_rows: int):
    columns = dict.fromkeys(["unit_id", "value"], pa.repeat(1, n_rows))
    date_columns = dict.fromkeys(
        ["start_epoch_days", "stop_epoch_days"], pa.nulls(n_rows, pa.int16())
    )
    pq.write_table(
        pa.table(columns | date_columns), folder / "A.parquet", row_group_size=100_000
    )
    return create_df(
        spark, "path string, file string", [("A", f"file:{folder}/A.parquet")]
    )


def test_rows_read_from_small_file_list_are_not_broadcast(spark, tmp_path):
    df = read_parquet_files(make_data_file(spark, tmp_path, 10))
    requests_df = spark.range(10**7).selectExpr("string(id) AS path")
    assert "BroadcastExchange" not in get_physical_plan(df.join(requests_df, "path"))


def test_read_and_write_partitions_are_limited_to_about_a_million_rows(spark, tmp_path):
    df = read_parquet_files(make_data_file(spark, tmp_path, 6_000_000))
    assert df.rdd.getNumPartitions() >= 6
    row_counts_df = create_df(spark, "path string, n_rows bigint", [("A", 40_000_000)])
    sample_df = create_df(spark, "path string, unit_id bigint", [("A", 1)])
    assert (
        repartition_by_dataset(
            sample_df, row_counts_df, ["path"]
        ).rdd.getNumPartitions()
        >= 40
    )
