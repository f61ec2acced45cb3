"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from collections.abc import Iterator
from pathlib import Path
from random import Random
from urllib.parse import urlsplit

import pytest

from regvault.plans.build import read_entries
from regvault.runtime.scratch import materialize
from regvault.schemas import TABLE_SCHEMAS
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from regvault.streaming import new_pseudonyms, release_status
from regvault.streaming.batches import UpsertTable
from tests.support import samples
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    dicts,
    read_table,
    make_test_secrets,
    select,
    write_tables,
)


def simulate_arrivals(
    source_dir: str, target_dir: Path, table: str, n_batches: int
) -> Iterator[str]:
    """Copy all tables, appending `table` in shuffled batches and yielding after each batch."""
    rows_by_table = {name: read_table(source_dir, name) for name in TABLE_SCHEMAS}
    incoming_rows = rows_by_table.pop(table)
    Random(1).shuffle(incoming_rows)
    for batch in range(n_batches):
        yield write_tables(
            target_dir,
            **({} if batch else rows_by_table),
            **{table: incoming_rows[batch::n_batches]},
        )


def test_compaction_limits_folder_count_and_write_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("regvault.sources.output.PARTS_PER_MERGE", 3)
    output = Output(spark, tmp_path)
    folder_counts = []
    for n in range(10):
        txn = output.begin()
        txn.append("log", spark.range(n, numPartitions=1))
        txn.compact("log")
        snapshot = output.snapshot()
        txn.commit()
        folder_counts.append(len(output.folders("log")))
        if n == 8:
            assert snapshot.read("log", "id long").count() == sum(range(8))

    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(
        to_multiset(output.read("log", "id long")),
        [(i,) for n in range(10) for i in range(n)],
    )
    assert spark.read.parquet(f"{tmp_path}/log").count() <= 3 * sum(range(10))


def test_upserted_keys_are_rewritten_a_logarithmic_number_of_times(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("regvault.sources.output.PARTS_PER_MERGE", 2)
    table = UpsertTable("t", "id long, n long", ["id"], ["sum(n) AS n"])
    output = Output(spark, tmp_path)
    for key in range(31):
        txn = output.begin()
        table.upsert(spark.sql(f"SELECT {key}L AS id, 1L AS n"), txn)
        txn.commit()

    assert_same_rows(to_multiset(table.read(output)), [(key, 1) for key in range(31)])
    assert (
        len(output.folders("t")) == 5
        and spark.read.parquet(f"{tmp_path}/t").count() == 16 * 5
    )


def test_new_pseudonyms_do_not_collide_across_batches(spark, make_tables, tmp_path):
    existing_mappings = [
        (f"old{pseudonym}", "PERSON_NO", pseudonym) for pseudonym in range(16)
    ]
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        pseudonyms=existing_mappings,
        deliveries=[samples.delivery(1, samples.descriptor())],
        delivery_lines=[(1, n, f"{n};x;;2020-01-01;") for n in range(30)],
    )
    make_tables(delivery_lines=[(1, -n, f"{n};x;;2020-01-01;") for n in range(20, 60)])
    tables = Tables(spark, source)
    output = Output(spark, tmp_path / "out")
    lines_df = tables.stream("delivery_lines", files_per_batch=1)
    secrets = make_test_secrets(spark, source)
    new_pseudonyms.start(lines_df, tables, secrets, output, bits=8).awaitTermination()

    pseudonyms = [row["pseudonym"] for row in dicts(new_pseudonyms.results(output))]
    assert len(pseudonyms) == len(set(pseudonyms)) == 60
    assert set(pseudonyms) <= set(range(16, 256))


def test_micro_batches_clean_up_scratch_files_and_compact_output(
    spark, make_tables, tmp_path
):
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[samples.delivery(1, samples.descriptor())],
    )
    for n in range(19):
        make_tables(delivery_lines=[(1, n, f"{n};x;;2020-01-01;")])
    other_job_df = materialize(spark.range(3))
    scratch_dir = Path(urlsplit(other_job_df.inputFiles()[0]).path).parents[1]
    paths_before = set(scratch_dir.iterdir())
    tables = Tables(spark, source)
    output = Output(spark, tmp_path / "out")
    lines_df = tables.stream("delivery_lines", files_per_batch=1)
    new_pseudonyms.start(
        lines_df, tables, make_test_secrets(spark, source), output
    ).awaitTermination()

    assert set(scratch_dir.iterdir()) == paths_before and other_job_df.count() == 3
    assert output.has_batch(19) and len(output.folders("identifier_uses")) == 5
    assert len(new_pseudonyms.get_vault(output).output.folders("pseudonyms")) == 5
    assert new_pseudonyms.read_assigned_pseudonyms(output).count() == 19
