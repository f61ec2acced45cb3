"""The published Parquet layout: each dataset is either flat or partitioned by start year."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.functions.paths import (
    from_partition_name,
    is_truncated,
    to_folder_name,
    to_partition_name,
)
from regvault.functions.sql import literal, matches
from regvault.functions.versions import FILE_KEY, is_flat
from regvault.runtime.folders import Location, is_arrow_accessible
from regvault.runtime.frames import aggregate_by, union_by_name, sum_column
from regvault.runtime.scratch import materialize
from regvault.runtime.session import run_concurrently
from regvault.runtime.skew import join_lookup, listed, estimate_task_count
from regvault.sources.output import Attempt, Output, get_table_relative_paths
from regvault.sources.parquet_parts import (
    MAX_ROWS_PER_TASK,
    PARTS_SCHEMA,
    read_parts,
    write_parts,
)

SPLIT_THRESHOLD_ROWS = 100_000
DAY_COLUMNS = "start_epoch_days smallint, stop_epoch_days smallint"
REJECTED_FILES_SCHEMA = "store string, path string, n_rows bigint, n_bad_years bigint"
INDEX_SCHEMA = (
    "store string, path string, start_year string, n_rows bigint, folder string"
)
HAS_VALID_YEAR = matches("start_year", "[0-9]{4}")
IS_REJECTED = "(by_year AND n_bad_years > 0)"

_LAYOUTS = {"flat": False, "by_year": True}
_PART_INDEX_TABLE = "part_index"

# On local or mounted disks, Hadoop would write a checksum file next to every data file. Parquet
# pages already have their own checksums.
_NO_CHECKSUM_FILES_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_datasets(
    df: DataFrame,
    datasets: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    *,
    folder_names: dict[str, str],
    by_year: bool,
    split_above: int = SPLIT_THRESHOLD_ROWS,
) -> DataFrame | None:
    """Write the rows of each dataset in `datasets` to its own directory, in a single job.

    `datasets` contains `keys` and `n_rows`; `folder_names` maps partition columns to expressions
    over it. A small dataset becomes one file (per year), while a large one is salted into splits
    of half the average task size. The write fails if an epoch day overflows 16 bits.

    Returns each written `part` under `output_dir` with its `n_rows`, for `append_part_index`. On
    Hadoop-only file systems, writes the same layout with Spark's native writer and returns None.
    """
    dataset_dirs = datasets.selectExpr(
        *keys,
        "n_rows",
        *(f"{expr} AS folder_{name}" for name, expr in folder_names.items()),
    )
    partitioned = repartition_by_dataset(
        df, dataset_dirs, keys, split_above
    ).selectExpr(
        "piece",
        *(f"folder_{name} AS {name}" for name in folder_names),
        *get_published_columns(by_year),
    )
    partition_cols = [*folder_names, *(["start_year"] if by_year else [])]
    if not is_arrow_accessible(root := str(Location(df.sparkSession, output_dir))):
        partitioned.drop("piece").write.options(**_NO_CHECKSUM_FILES_OPTIONS).parquet(
            root, partitionBy=partition_cols
        )
        return None
    dir_concat_args = "".join(
        f"'{column}=', {column}, '/', " for column in partition_cols
    )
    with_paths = partitioned.selectExpr(
        f"concat({dir_concat_args}'part-', piece, '.parquet') AS part", "*"
    )
    return materialize(write_parts(with_paths.drop("piece", *partition_cols), root))


def append_part_index(
    parts_by_table: Mapping[str, DataFrame | None], attempt: Attempt
) -> None:
    """Append the `write_datasets` results for each of an attempt's tables to `part_index`."""
    if parts_by_table and all(parts is not None for parts in parts_by_table.values()):
        index_dfs = [
            parts.selectExpr(
                f"'{name}' AS table_name", f"'{attempt.id}' AS written_by", "*"
            )
            for name, parts in parts_by_table.items()
        ]
        attempt.append(_PART_INDEX_TABLE, union_by_name(*index_dfs).hint("rebalance"))


def lookup_indexed_parts(
    output: Output, tables: Sequence[str], *partition_cols: str
) -> DataFrame | None:
    """Return the part files of `tables` for `read_parts`, or None if the index is incomplete.

    Each row includes `table_name`, `attempt` and the directory values for `partition_cols`.
    """
    indexed_attempts = set(output.attempts(_PART_INDEX_TABLE))
    if not indexed_attempts or not all(
        indexed_attempts.issuperset(output.attempts(name)) for name in tables
    ):
        return None
    index = output.read(
        _PART_INDEX_TABLE, f"table_name string, written_by string, {PARTS_SCHEMA}"
    )
    file_expr = f"concat_ws('/', {literal(output.root)}, table_name, 'attempt=' || written_by, part)"
    return index.where(F.col("table_name").isin(list(tables))).selectExpr(
        "table_name",
        "written_by AS attempt",
        *(
            f"try_element_at(str_to_map(part, '/', '='), '{column}') AS {column}"
            for column in partition_cols
        ),
        f"{file_expr} AS file",
        "int(NULL) AS row_group",
        "n_rows",
    )


def repartition_by_dataset(
    df: DataFrame,
    datasets: DataFrame,
    keys: Sequence[str],
    split_above: int = SPLIT_THRESHOLD_ROWS,
) -> DataFrame:
    """Join `df` to `datasets`, salt each into `n_pieces`, and assign each `piece` to one task."""
    total_rows = sum_column(datasets, "n_rows")
    n_tasks = estimate_task_count(df.sparkSession, total_rows, MAX_ROWS_PER_TASK)
    rows_per_split = max(split_above, total_rows // (2 * n_tasks))
    split_plan = datasets.selectExpr(
        "*",
        f"pmod(hash({', '.join(keys)}), {n_tasks}) AS first_task",
        f"least(ceil(n_rows / {rows_per_split}), {n_tasks}) AS n_pieces",
    )
    return (
        join_lookup(df, split_plan, keys)
        .selectExpr(
            "*", "pmod(xxhash64(unit_id, spark_partition_id()), n_pieces) AS piece"
        )
        .selectExpr("*", "int(first_task + piece) AS task")
        .repartitionById(n_tasks, "task")
    )


def get_published_columns(by_year: bool) -> list[str]:
    """Return a data file's column expressions in order, with smallint days and a string year."""
    day_exprs = [
        f"""CASE WHEN {column} IS NULL OR try_cast({column} AS smallint) IS NOT NULL
            THEN CAST({column} AS smallint) ELSE raise_error('day outside 16 bits') END AS {column}"""
        for column in ("start_epoch_days", "stop_epoch_days")
    ]
    year_exprs = ["CAST(start_year AS string) AS start_year"] if by_year else []
    return ["unit_id", "value", *day_exprs, *year_exprs]


def count_rows_by_year(observations: DataFrame) -> DataFrame:
    """Count rows per data file and `start_year`. The year is null for flat files."""
    year_expr = f"IF({is_flat('path')}, NULL, start_year) AS start_year"
    return aggregate_by(observations, [*FILE_KEY, year_expr], "count(*) AS n_rows")


def summarize_data_files(year_counts: DataFrame) -> DataFrame:
    """Aggregate `count_rows_by_year` into per-file `n_rows` and the columns `IS_REJECTED` uses."""
    return aggregate_by(
        year_counts,
        [*FILE_KEY, f"NOT {is_flat('path')} AS by_year"],
        "sum(n_rows) AS n_rows",
        f"sum(IF({HAS_VALID_YEAR}, 0, n_rows)) AS n_bad_years",
    )


def write_data_files(observations: DataFrame, output: Output) -> None:
    """Write one dataset per store and path in `observations`, overwriting previous output.

    If any row of a year-partitioned dataset lacks a four-digit year, the entire dataset is rejected
    and recorded in the `refused` table. The `folder_index` and `part_index` tables let readers
    look up the directories and files of the remaining datasets.
    """
    year_counts = materialize(count_rows_by_year(observations))
    file_stats = materialize(summarize_data_files(year_counts))
    attempt = output.begin_afresh("write_data_files")

    def write_layout(name: str, by_year: bool) -> DataFrame | None:
        return write_datasets(
            observations.where(f"{'NOT' if by_year else ''} {is_flat('path')}"),
            file_stats.where(f"by_year = {by_year} AND NOT {IS_REJECTED}"),
            FILE_KEY,
            attempt.claim(name),
            folder_names={key: to_partition_name(key) for key in FILE_KEY},
            by_year=by_year,
        )

    rejected = file_stats.where(IS_REJECTED).drop("by_year")
    partition_exprs = ", ".join(
        f"'{key}=' || {to_partition_name(key)}" for key in FILE_KEY
    )
    dir_expr = f"""concat_ws('/', IF({is_flat("path")}, 'flat', 'by_year'), 'attempt={attempt.id}',
        {partition_exprs}, 'start_year=' || start_year) AS folder"""
    index = year_counts.join(rejected, FILE_KEY, "left_anti").selectExpr("*", dir_expr)
    write_results = run_concurrently(
        output.spark,
        *(partial(write_layout, name, by_year) for name, by_year in _LAYOUTS.items()),
        partial(attempt.write, {"refused": rejected, "folder_index": index}),
        partial(record_long_names, file_stats, FILE_KEY, attempt),
    )
    append_part_index(dict(zip(_LAYOUTS, write_results)), attempt)
    attempt.commit()


def read_data_files(
    output: Output, years: Sequence[str] | None = None, files: DataFrame | None = None
) -> DataFrame:
    """Read the output of `write_data_files` with the `observations` schema.

    Pass `years`, or `files` with `store` and `path` columns, to prune partitions. Only matching
    directories from the index are listed. When reading all directories, or more than 10,000,
    listing is skipped and the indexed files are distributed directly across tasks.
    """

    def apply_filters(df: DataFrame) -> DataFrame:
        df = df if years is None else df.where(F.col("start_year").isin(list(years)))
        return df if files is None else join_lookup(df, files, FILE_KEY, "left_semi")

    def read_layout(layout: str) -> DataFrame:
        return output.read_partitioned(
            layout, schema, get_table_relative_paths(layout, partition_dirs)
        )

    columns = f"unit_id bigint, value string, {DAY_COLUMNS}"
    schema = f"{columns}, store string, path string, start_year string"
    partition_dirs = None
    if (years is not None or files is not None) and output.folders("folder_index"):
        partition_dirs = listed(
            apply_filters(output.read("folder_index", INDEX_SCHEMA)), "folder"
        )
    layouts = list(_LAYOUTS) if years is None else ["by_year"]
    parts = (
        lookup_indexed_parts(output, layouts, *FILE_KEY, "start_year")
        if partition_dirs is None
        else None
    )
    if parts is not None:
        selected_parts = apply_filters(
            decode_partition_names(
                parts.drop("table_name", "attempt"), FILE_KEY, output
            )
        )
        df = read_parts(selected_parts, columns)
        return df.selectExpr(
            *FILE_KEY, "* EXCEPT (store, path, start_year)", "start_year"
        )
    df = union_by_name(
        *run_concurrently(
            output.spark, *(partial(read_layout, name) for name in layouts)
        )
    )
    decoded = apply_filters(decode_partition_names(df, FILE_KEY, output))
    return decoded.selectExpr(*FILE_KEY, "* EXCEPT (store, path, attempt)")


def stage_years(observations: DataFrame, output: Output) -> None:
    """Write one partition per four-digit year for `read_data_files`. Datasets share part files."""
    valid_df = observations.where(HAS_VALID_YEAR)
    attempt = output.begin_afresh("stage_years")
    encoded = valid_df.withColumns(
        {key: F.expr(to_folder_name(key)) for key in FILE_KEY}
    )
    encoded.write.parquet(attempt.claim("by_year"), partitionBy="start_year")
    attempt.commit()


def record_long_names(
    datasets: DataFrame, columns: Sequence[str], attempt: Attempt
) -> None:
    """Append any names that are truncated in partition paths to the `long_names` table."""
    names = datasets.selectExpr(f"explode(array({', '.join(columns)})) AS true_name")
    names = names.selectExpr("*", f"{to_partition_name('true_name')} AS folder")
    if not (truncated := names.where(is_truncated("folder"))).isEmpty():
        attempt.append("long_names", truncated.distinct())


def decode_partition_names(
    df: DataFrame, columns: Sequence[str], output: Output
) -> DataFrame:
    """Decode partition columns read from directory names back to their original values."""
    for column in columns:
        name_expr = from_partition_name(column)
        if output.folders("long_names"):
            long_names = output.read(
                "long_names", "true_name string, folder string"
            ).distinct()
            df = join_lookup(
                df, long_names.withColumnRenamed("folder", column), [column], "left"
            )
            name_expr = f"coalesce(true_name, {name_expr})"
        df = df.withColumn(column, F.expr(name_expr)).drop("true_name")
    return df
