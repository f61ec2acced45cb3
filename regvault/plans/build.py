"""Build validated, pseudonymized Parquet datasets and their catalog entries from deliveries.

A build adds these tables to an output directory:

    build_outcomes   one row per delivery: its status and, on failure, the step and reasons
    build_findings   violation counts per delivery and rule
    built_entries    the catalog entry of each built delivery, as JSON lines
    data/SHAPE       the datasets, partitioned as `delivery_id=N/path=NAME__DRAFT[/start_year=YYYY]`
    part_index       every file of those datasets, so readers can avoid directory listings
    issued_rows      with an issuer, the rows assigned new pseudonyms, and how many (`n_new`)
    long_names       any paths that are too long to use as partition directory names

Every data file has the columns `unit_id`, `value`, `start_epoch_days` and `stop_epoch_days`.
The types of the first two depend on the delivery, so datasets are grouped by their shape.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from regvault.functions.metadata import ENTRY_STRUCT
from regvault.functions.parsing import epoch_day_to_year
from regvault.functions.paths import to_partition_name
from regvault.functions.versions import draft_path
from regvault.operators.descriptor_checks import filter_valid_descriptors
from regvault.operators.entries import catalog_entries
from regvault.operators.lines import IS_PARTITIONED_BY_YEAR, reread_lines
from regvault.operators.profile import temporal_coverage
from regvault.operators.pseudonyms import (
    ID_TYPE_COLUMNS,
    get_distinct_identifiers,
    hint_hash_join_if_smaller,
    rejoin_split_lines,
    pseudonymize_ids_and_values,
    get_unsplit_lines,
)
from regvault.plans.mapping import Issuer
from regvault.plans.validation import Scope, validate
from regvault.runtime.frames import (
    empty_dataframe,
    aggregate_by,
    union_by_name,
    sum_column,
)
from regvault.runtime.scratch import materialize
from regvault.runtime.session import run_concurrently
from regvault.runtime.skew import join_lookup, listed
from regvault.schemas import ENTRY_SCHEMA, to_camel_case_ddl
from regvault.sources.data_files import (
    DAY_COLUMNS,
    lookup_indexed_parts,
    record_long_names,
    append_part_index,
    decode_partition_names,
    write_datasets,
)
from regvault.sources.output import Attempt, Output, get_table_relative_paths
from regvault.sources.parquet_parts import read_parts
from regvault.sources.tables import Tables

OUTCOMES_SCHEMA = """
    delivery_id bigint, store string, dataset string, kind string, revision string, shape string,
    status string, failed_step string, reasons array<string>, path string, n_rows bigint"""
ENTRIES_SCHEMA = (
    f"deliveryId bigint, store string, entry {to_camel_case_ddl(ENTRY_SCHEMA)}"
)
ROWS_SCHEMA = f"""
    attempt string, delivery_id bigint, path string, unit_id string, value_text string,
    value_long bigint, value_double double, {DAY_COLUMNS}, start_year string"""
ROW_COLUMNS = tuple(column.split()[0] for column in ROWS_SCHEMA.split(","))
BUILT_KEY = ["delivery_id", "attempt"]

_DATA_PREFIX = "data/"
_VALUE_COLUMNS = {
    "string": "value_text",
    "bigint": "value_long",
    "double": "value_double",
}
_LAYOUT = f"""concat_ws('-',
    IF(unit_id_type IS NULL, 'string', 'bigint'),
    CASE WHEN value_id_type IS NOT NULL OR value_type IN ('LONG', 'DATE') THEN 'bigint'
        WHEN value_type = 'DOUBLE' THEN 'double' ELSE 'string' END,
    IF({IS_PARTITIONED_BY_YEAR}, 'by_year', 'flat'))"""
_ALL_LAYOUTS = ", ".join(
    f"'{'-'.join(shape)}'"
    for shape in product(["string", "bigint"], _VALUE_COLUMNS, ["by_year", "flat"])
)


class Shape(NamedTuple):
    """A dataset's column types and partition layout, with a name like 'bigint-string-by_year'."""

    unit_type: str
    value_type: str
    layout: str

    @classmethod
    def named(cls, name: str) -> "Shape":
        return cls(*name.split("-"))


@dataclass(frozen=True)
class Build:
    """The build results for a set of deliveries, before they are written.

    `rows` holds the pseudonymized lines of the valid deliveries, including those that later
    failed on an unmapped identifier, so filter it by `outcomes`. It is None if there is no data.
    """

    outcomes: DataFrame
    findings: DataFrame
    entries: DataFrame
    rows: DataFrame | None

    @property
    def built(self) -> DataFrame:
        return self.outcomes.where("status = 'built'")


def build_deliveries(
    tables: Tables, output: Output, scope: Scope = Scope(), issuer: Issuer | None = None
) -> None:
    """Build the deliveries in scope, replacing any earlier build in `output`."""
    attempt = output.begin_afresh("build")
    write_build(prepare_build(tables, scope, issuer), attempt)
    attempt.commit()


def prepare_build(
    tables: Tables, scope: Scope = Scope(), issuer: Issuer | None = None
) -> Build:
    """Decrypt, validate, pseudonymize and normalize. Any violation fails the entire delivery.

    An identifier without a pseudonym is a violation, unless an `issuer` is given to assign one.
    """
    validation = validate(tables, scope)
    descriptors = validation.descriptors
    findings = validation.findings
    if validation.lines is None:
        entries = catalog_entries(
            filter_valid_descriptors(descriptors), None, scope.language
        )
        return Build(_build_outcomes(descriptors, findings), findings, entries, None)

    findings = materialize(findings)
    # Rows are sorted by shape, and sorting on its index is much faster than on its name.
    valid_descriptors = descriptors.join(
        findings, "delivery_id", "left_anti"
    ).selectExpr(
        "*", f"int(array_position(array({_ALL_LAYOUTS}), {_LAYOUT})) AS shape_no"
    )
    valid_lines = reread_lines(
        validation.lines,
        valid_descriptors,
        *ID_TYPE_COLUMNS,
        "shape_no",
        n_descriptors=descriptors.count(),
    )
    n_lines = sum_column(
        validation.tally.join(findings, "delivery_id", "left_anti"), "n_lines"
    )
    rows = _pseudonymize_lines(valid_lines, n_lines, tables, issuer)
    unmapped_counts = aggregate_by(
        rows.where("is_unmapped"), ["delivery_id"], "count(*) AS n"
    )
    findings = union_by_name(
        findings,
        unmapped_counts.selectExpr(
            "*", "'pseudonym' AS subject", "'unmapped_id' AS rule"
        ),
    )
    outcomes = materialize(_build_outcomes(descriptors, findings, validation.tally))
    built_descriptors = descriptors.join(
        outcomes.where("status = 'built'"), "delivery_id", "left_semi"
    )
    entries = catalog_entries(
        built_descriptors, temporal_coverage(validation.tally), scope.language
    )
    return Build(outcomes, findings, entries, rows)


def write_build(build: Build, attempt: Attempt) -> None:
    """Write the data, entries, outcomes and findings of a build to an attempt."""
    entry_expr = f"CAST({ENTRY_STRUCT} AS {to_camel_case_ddl(ENTRY_SCHEMA)}) AS entry"
    documents = build.entries.selectExpr(
        "delivery_id AS deliveryId", "store", entry_expr
    )
    reports = {"build_outcomes": build.outcomes, "build_findings": build.findings}
    write_tasks = [
        partial(
            documents.write.json, attempt.claim("built_entries"), ignoreNullFields=True
        ),
        partial(attempt.write, append=reports),
    ]
    if build.rows is not None:
        write_tasks.append(partial(_write_data, build, attempt))
        write_tasks.append(partial(record_long_names, build.built, ["path"], attempt))
        if "n_new" in build.rows.columns:
            write_tasks.append(partial(_write_issued_rows, build, attempt))
    run_concurrently(attempt.spark, *write_tasks)


def compact_reports(attempt: Attempt) -> None:
    """Compact the report tables from a series of builds, leaving their data files in place."""
    for name in ("build_outcomes", "build_findings", "issued_rows", "long_names"):
        attempt.compact(name)
    attempt.compact("built_entries", ENTRIES_SCHEMA, "json")


def read_outcomes(output: Output) -> DataFrame:
    """Read the build outcome of each delivery."""
    return output.read("build_outcomes", OUTCOMES_SCHEMA)


def read_entries(output: Output) -> DataFrame:
    """Read the built catalog entries, with their `delivery_id` and `store`."""
    return (
        output.read("built_entries", ENTRIES_SCHEMA, "json")
        .selectExpr(
            "deliveryId AS delivery_id",
            "store",
            f"CAST(entry AS {ENTRY_SCHEMA}) AS entry",
        )
        .selectExpr("delivery_id", "store", "entry.*")
    )


def read_rows(
    output: Output,
    datasets: DataFrame | None = None,
    *,
    columns: Sequence[str] = ROW_COLUMNS,
    skipped: DataFrame | None = None,
) -> DataFrame:
    """Read the rows of all written datasets, with ids as strings and one value column per type.

    If `datasets` is given, keyed by `delivery_id` and optionally `attempt`, only their files are
    read. Its other columns are joined to the file list, so they reach the rows without a shuffle.
    Datasets in `skipped`, keyed by `BUILT_KEY`, are excluded. Spark cannot prune columns in these
    reads, so pass `columns` if only a few are needed, including at least one stored in the files.
    """

    def filter_datasets(df: DataFrame) -> DataFrame:
        included = (
            df if skipped is None else join_lookup(df, skipped, BUILT_KEY, "left_anti")
        )
        return _join_dataset_columns(included, datasets)

    dataset_columns = [] if datasets is None else datasets.drop(*BUILT_KEY).columns
    output_columns = list(dict.fromkeys([*columns, *dataset_columns]))
    tables = [name for name in output.table_names if name.startswith(_DATA_PREFIX)]
    parts = lookup_indexed_parts(output, tables, "delivery_id", "path", "start_year")
    if parts is None:
        return filter_datasets(_read_rows_by_listing(output, tables, datasets)).select(
            output_columns
        )
    parts = parts.selectExpr(
        "* EXCEPT (delivery_id)", "bigint(delivery_id) AS delivery_id"
    )
    parts = materialize(
        filter_datasets(decode_partition_names(parts, ["path"], output))
    )
    unused_columns = {"table_name", *ROW_COLUMNS} - set(output_columns)
    common_fields = [
        c
        for c in f"unit_id string, {DAY_COLUMNS}".split(", ")
        if c.split()[0] in columns
    ]
    if set(columns).isdisjoint(_VALUE_COLUMNS.values()):
        return read_parts(parts.drop(*unused_columns), ", ".join(common_fields)).select(
            output_columns
        )

    def read_by_value_type(value_type: str) -> DataFrame:
        matching_parts = parts.where(
            f"split_part(table_name, '-', 2) = '{value_type}'"
        ).drop(*unused_columns)
        rows = read_parts(
            matching_parts, ", ".join([*common_fields, f"value {value_type}"])
        )
        return rows.withColumnRenamed("value", _VALUE_COLUMNS[value_type])

    value_types = {
        Shape.named(name.removeprefix(_DATA_PREFIX)).value_type for name in tables
    }
    dfs = run_concurrently(
        output.spark,
        *(partial(read_by_value_type, dtype) for dtype in sorted(value_types)),
    )
    return union_by_name(empty_dataframe(output.spark, ROWS_SCHEMA), *dfs).select(
        output_columns
    )


def read_rows_with_new_counts(
    output: Output, datasets: DataFrame | None = None
) -> DataFrame:
    """Return `read_rows` with `n_new` added. Only datasets with new pseudonyms are shuffled."""
    issued_datasets = (
        output.read("issued_rows", ROWS_SCHEMA).select(BUILT_KEY).distinct()
    )
    if datasets is not None:
        issued_datasets = issued_datasets.join(datasets, BUILT_KEY, "left_semi")
    issued_datasets = materialize(issued_datasets)
    issued_dataset_rows, other_rows = run_concurrently(
        output.spark,
        partial(read_rows, output, issued_datasets),
        partial(read_rows, output, datasets, skipped=issued_datasets),
    )
    rows_with_counts = _join_dataset_columns(
        with_new_counts(issued_dataset_rows, output), datasets
    )
    return union_by_name(other_rows.selectExpr("*", "0 AS n_new"), rows_with_counts)


def with_new_counts(rows: DataFrame, output: Output) -> DataFrame:
    """Add `n_new` to rows from `read_rows`: the number of new pseudonyms in their id and value.

    Data files do not record this, and it cannot be inferred from the pseudonym, as a provider may
    reissue a stored one. Rows are therefore matched one-to-one with equal rows in `issued_rows`.
    """
    match_columns = [
        name
        for name in rows.columns
        if name not in ("path", "value_double", "start_year")
    ]
    issued_rows = output.read("issued_rows", f"{ROWS_SCHEMA}, n_new int")
    # This aggregation is sort-based; leading with a hash avoids field-by-field comparisons.
    hash_expr = f"xxhash64({', '.join(match_columns)}) AS digest"
    grouped_rows = aggregate_by(
        union_by_name(rows, issued_rows),
        [hash_expr, *match_columns, "string(value_double) AS spelled"],
        *(
            f"max({name}) AS {name}"
            for name in rows.columns
            if name not in match_columns
        ),
        "count_if(n_new IS NULL) AS n_rows",
        *(f"count_if(n_new >= {n}) AS n_with_{n}" for n in (1, 2)),
    )
    return (
        grouped_rows.where("n_rows > 0")
        .selectExpr("*", "explode(sequence(1, n_rows)) AS place")
        .selectExpr(
            *rows.columns, "int(place <= n_with_1) + int(place <= n_with_2) AS n_new"
        )
    )


def _join_dataset_columns(df: DataFrame, datasets: DataFrame | None) -> DataFrame:
    """Join files or rows to `datasets`, if given. Its columns replace those of the same name."""
    if datasets is None:
        return df
    join_keys = [key for key in BUILT_KEY if key in datasets.columns]
    return join_lookup(df.drop(*datasets.drop(*join_keys).columns), datasets, join_keys)


def _read_rows_by_listing(
    output: Output, tables: list[str], datasets: DataFrame | None
) -> DataFrame:
    """Read rows without an index by listing the directories of `datasets`, or all if over 10,000."""
    directories = None
    if tables and datasets is not None and "attempt" in datasets.columns:
        directory_expr = f"concat('{_DATA_PREFIX}', shape, '/attempt=', attempt, '/delivery_id=', delivery_id)"
        shapes = (
            read_outcomes(output).where("n_rows > 0").select("delivery_id", "shape")
        )
        directories = listed(datasets.join(shapes, "delivery_id"), directory_expr)

    def read_table(table: str) -> DataFrame:
        shape = Shape.named(table.removeprefix(_DATA_PREFIX))
        schema = f"""unit_id {shape.unit_type}, value {shape.value_type}, {DAY_COLUMNS},
            delivery_id bigint, path string, start_year string"""
        return output.read_partitioned(
            table, schema, get_table_relative_paths(table, directories)
        ).selectExpr(
            "* EXCEPT (unit_id, value)",
            "CAST(unit_id AS string) AS unit_id",
            f"value AS {_VALUE_COLUMNS[shape.value_type]}",
        )

    read_tasks = [partial(read_table, table) for table in tables]
    rows = union_by_name(
        empty_dataframe(output.spark, ROWS_SCHEMA),
        *run_concurrently(output.spark, *read_tasks),
    )
    return decode_partition_names(rows, ["path"], output).select(*rows.columns)


def _pseudonymize_lines(
    lines: DataFrame, n_lines: int, tables: Tables, issuer: Issuer | None
) -> DataFrame:
    """Materialize the lines with pseudonyms replacing every identifier that requires one."""
    if issuer:
        mapping, hot_keys = issuer.lookup_for(get_distinct_identifiers(lines), tables)
        mapping = hint_hash_join_if_smaller(
            mapping, issuer.vault.n_pairs, n_lines, issuer.vault.n_buckets
        )
    else:
        mapping, hot_keys = tables.pseudonyms, None
        mapping = hint_hash_join_if_smaller(mapping, mapping.count(), n_lines)
    projected_lines = lines.selectExpr(
        "delivery_id",
        "line_no",
        "unit_id",
        "value",
        *ID_TYPE_COLUMNS,
        "IF(unit_id_type IS NULL, unit_id, NULL) AS plain_id",
        "value_long",
        "IF(value_id_type IS NULL AND value_long IS NULL, value, NULL) AS value_text",
        "start_day",
        "stop_day",
        "shape_no",
    )
    mapped_rows = materialize(
        pseudonymize_ids_and_values(projected_lines, mapping, hot_keys),
        partition_by="shape_no",
    )
    rejoined_lines = materialize(
        rejoin_split_lines(mapped_rows), partition_by="shape_no"
    )
    return union_by_name(get_unsplit_lines(mapped_rows), rejoined_lines).selectExpr(
        *(["n_new"] if issuer else []),
        "delivery_id",
        "unit_id_pseudonym",
        "plain_id",
        "coalesce(value_pseudonym, value_long) AS value_long",
        "value_text",
        "CAST(start_day AS smallint) AS start_epoch_days",
        "CAST(stop_day AS smallint) AS stop_epoch_days",
        "is_unmapped",
        f"elt(shape_no, {_ALL_LAYOUTS}) AS shape",
    )


def _build_outcomes(
    descriptors: DataFrame, findings: DataFrame, line_counts: DataFrame | None = None
) -> DataFrame:
    has_data = "kind != 'metadata'"
    delivery_expr = f"""struct(store, dataset, kind, revision,
        IF({has_data}, {_LAYOUT}, NULL) AS shape) AS delivery"""
    path_expr = f"IF({has_data}, {draft_path('dataset', f'NOT {IS_PARTITIONED_BY_YEAR}')}, NULL) AS path"
    input_dfs = [
        descriptors.selectExpr(
            "delivery_id", delivery_expr, path_expr, "bigint(NULL) AS n_lines"
        )
    ]
    if line_counts is not None:
        input_dfs.append(line_counts.selectExpr("delivery_id", "n_lines"))
    is_built = "count(rule) = 0"
    return aggregate_by(
        union_by_name(*input_dfs, findings),
        ["delivery_id"],
        "max(delivery) AS delivery",
        f"IF({is_built}, 'built', 'failed') AS status",
        """CASE WHEN bool_or(subject = 'seal') THEN 'decrypting'
            WHEN bool_or(subject != 'pseudonym') THEN 'validating'
            WHEN bool_or(subject = 'pseudonym') THEN 'pseudonymizing' END AS failed_step""",
        "sort_array(collect_set(rule)) AS reasons",
        f"IF({is_built}, max(path), NULL) AS path",
        f"IF({is_built}, sum(n_lines), NULL) AS n_rows",
    ).selectExpr("delivery_id", "delivery.*", "* EXCEPT (delivery_id, delivery)")


def _write_issued_rows(build: Build, attempt: Attempt) -> None:
    is_double = "split_part(shape, '-', 2) = 'double'"
    rows = build.rows.where("n_new > 0").selectExpr(
        f"'{attempt.id}' AS attempt",
        "delivery_id",
        "coalesce(string(unit_id_pseudonym), plain_id) AS unit_id",
        f"IF({is_double}, NULL, value_text) AS value_text",
        "value_long",
        f"IF({is_double}, double(value_text), NULL) AS value_double",
        "start_epoch_days",
        "stop_epoch_days",
        "n_new",
    )
    attempt.append(
        "issued_rows", join_lookup(rows, build.built, ["delivery_id"], "left_semi")
    )


def _write_data(build: Build, attempt: Attempt) -> None:
    # Safe to collect: there are at most 12 shapes (2 id types x 3 value types x 2 layouts).
    shapes = build.built.where("n_rows > 0").selectExpr("shape").distinct().collect()
    write_tasks = {
        _DATA_PREFIX + name: partial(_write_layout, build, attempt, name)
        for (name,) in shapes
    }
    append_part_index(
        dict(zip(write_tasks, run_concurrently(attempt.spark, *write_tasks.values()))),
        attempt,
    )


def _write_layout(build: Build, attempt: Attempt, name: str) -> DataFrame | None:
    shape = Shape.named(name)
    value_column = "value_long" if shape.value_type == "bigint" else "value_text"
    rows = build.rows.where(f"shape = '{name}'").selectExpr(
        "delivery_id",
        f"{'unit_id_pseudonym' if shape.unit_type == 'bigint' else 'plain_id'} AS unit_id",
        f"CAST({value_column} AS {shape.value_type}) AS value",
        "start_epoch_days",
        "stop_epoch_days",
        f"{epoch_day_to_year('start_epoch_days')} AS start_year",
    )
    return write_datasets(
        rows,
        build.built.where(f"shape = '{name}'"),
        ["delivery_id"],
        attempt.claim(_DATA_PREFIX + name),
        folder_names={"delivery_id": "delivery_id", "path": to_partition_name("path")},
        by_year=shape.layout == "by_year",
    )
