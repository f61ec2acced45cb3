"""No build entry point moves or lists a dataset's directories on the driver."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from regvault.queries import builds, jobs, streams
from tests.support import samples
from tests.support.samples import delivery, descriptor, job
from tests.support.tables import assert_same_rows, to_multiset

YEARS = [("2001",), ("2002",), ("2003",)]
CASES = [
    (builds.build_datasets, "start_year", YEARS),
    (jobs.run_job_queue_state, "n_rows", [(3,)]),
    (jobs.import_and_release, "start_year", YEARS),
    (builds.build_with_new_pseudonyms, "start_year", YEARS),
    (builds.status_register_by_year, "start_year", YEARS),
    (streams.ingest_stream, "n_rows", [(3,)]),
    (jobs.add_datasets, "n_rows", [(3,)]),
]


@pytest.fixture
def driver_paths(monkeypatch) -> list[str]:
    """Capture the paths passed to Spark's built-in Parquet reader and writer during a test."""
    captured_paths = []

    def spy_on(method):
        def wrapper(self, *paths, **options):
            captured_paths.extend(map(str, paths))
            return method(self, *paths, **options)

        return wrapper

    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "parquet", spy_on(io_class.parquet))
    return captured_paths


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_only_executors_access_built_files(
    spark, make_tables, tmp_path, driver_paths, case
):
    query, column, expected = case
    source = make_tables(
        unit_types=samples.UNIT_TYPES,
        deliveries=[delivery(1, descriptor("STATUS", unit="TOWN"))],
        delivery_lines=samples.lines(
            1, *(f"1;x;{y}-01-01;{y}-01-01;" for (y,) in YEARS)
        ),
        jobs=[job(1, "ADD", "D1", delivery_id=1)],
    )
    output_dir = tmp_path / "out"
    assert_same_rows(
        to_multiset(query(spark, source, output_dir=str(output_dir)), column), expected
    )
    assert len(list(output_dir.glob("data/*/*/delivery_id=1/*/start_year=*/*"))) == len(
        YEARS
    )
    assert not any(f"{output_dir}/data/" in path for path in driver_paths)
