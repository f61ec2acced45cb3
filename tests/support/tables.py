"""Helpers for writing test tables and collecting results for comparison."""

from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from regvault.queries import sql
from regvault.runtime.rows import arrow_schema
from regvault.schemas import TABLE_SCHEMAS

_cached_arrow_schema = cache(arrow_schema)


def _to_arrow_table(rows: list, ddl: str) -> pa.Table:
    schema = _cached_arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path | str, **rows_by_table: list) -> str:
    """Append rows (dicts or tuples) to each named table as a new Parquet file.

    Any other table that does not exist yet is created empty.
    """
    for name, ddl in TABLE_SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if name in rows_by_table or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(rows_by_table.get(name, []), ddl),
                table_dir / f"{uuid4()}.parquet",
            )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, ddl))


def select(data_dir: str, statement: str, **replaced: list) -> list[dict]:
    """Run SQL in DuckDB on the tables in `data_dir`, resolving references to library queries."""
    return run_standalone_sql(data_dir, sql.completed(statement), **replaced)


def run_standalone_sql(data_dir: str, statement: str, **replaced: list) -> list[dict]:
    """Run self-contained SQL in DuckDB on the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name, ddl in TABLE_SCHEMAS.items():
            override_rows = replaced.get(name)
            path = f"{data_dir}/{name}.parquet"
            conn.register(
                name,
                (
                    _to_arrow_table(override_rows, ddl)
                    if override_rows
                    else pq.read_table(path)
                ),
            )
        return conn.sql(statement).to_arrow_table().to_pylist()


def dicts(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan, which reflects AQE changes once an action has run on `result`."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def to_multiset(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples over the given columns (all columns by default)."""
    rows = dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_to_hashable(row[name]) for name in columns or row) for row in rows
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(actual: Counter, expected) -> None:
    expected = Counter(expected)
    extra = actual - expected
    missing = expected - actual
    assert (
        not extra and not missing
    ), f"surplus {list(extra)[:5]}, missing {list(missing)[:5]}"


def make_test_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dummy secret for each ID type in the `unit_types` table in `data_dir`."""
    id_types = {row["id_type"] for row in read_table(data_dir, "unit_types")} - {None}
    return create_df(
        spark,
        "id_type string, secret binary",
        [(id_type, b"made up") for id_type in id_types],
    )


def with_stub_pseudonyms(data_dir: str, replaced: dict[str, list]) -> dict[str, list]:
    """Return table overrides for `select` that give each unmapped identifier its stub pseudonym."""
    pseudonyms_sql = """
        SELECT identifier, id_type, pseudonym FROM pseudonyms
        UNION ALL
        SELECT identifier, id_type, pseudonym
        FROM lookup_pseudonyms ANTI JOIN pseudonyms USING (id_type, identifier)"""
    return replaced | {"pseudonyms": select(data_dir, pseudonyms_sql, **replaced)}
