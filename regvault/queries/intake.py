"""Ingest deliveries from data producers."""

from pyspark.sql import DataFrame, SparkSession

from regvault.operators import lines
from regvault.operators.descriptor_checks import CODES
from regvault.plans.validation import load_plain_lines
from regvault.runtime.scratch import materialize
from regvault.sources import archives
from regvault.sources.deliveries import parse_descriptors, split_lines
from regvault.sources.key_wrap import UnwrapFn, unwrap_with_openssl
from regvault.sources.sealed import (
    build_chunk_report,
    compute_content_digests,
    decrypt_chunks,
)
from regvault.sources.tables import Tables
from regvault.sources.uploads import read_descriptor_files, read_line_files


def read_deliveries(
    spark: SparkSession, data_dir: str, upload_dir: str | None = None
) -> DataFrame:
    """Split each line of `delivery_lines`, or of the text files in `upload_dir`, into fields."""
    if upload_dir:
        return split_lines(read_line_files(spark, upload_dir))
    return split_lines(Tables(spark, data_dir).delivery_lines)


def read_descriptors(
    spark: SparkSession, data_dir: str, upload_dir: str | None = None
) -> DataFrame:
    """Summarize each descriptor in `deliveries`, or in the JSON files in `upload_dir`."""
    if upload_dir:
        deliveries = read_descriptor_files(spark, upload_dir)
    else:
        deliveries = Tables(spark, data_dir).deliveries
    array_fields = {
        "n_identifiers": "descriptor.identifier_variables",
        "n_measures": "descriptor.measure_variables",
        "n_codes": CODES,
    }
    return parse_descriptors(deliveries).selectExpr(
        "delivery_id",
        "descriptor IS NOT NULL AS readable",
        "temporality",
        "descriptor.sensitivity_level",
        "get(descriptor.identifier_variables, 0).unit_type AS unit_type",
        "measure.unit_type AS measure_unit_type",
        "measure.data_type",
        "revision",
        *(
            f"IF(descriptor IS NULL, NULL, coalesce(array_size({field}), 0)) AS {name}"
            for name, field in array_fields.items()
        ),
    )


def decrypt_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt all sealed chunks into lines, with one row per chunk that fails authentication."""
    tables = Tables(spark, data_dir)
    return build_chunk_report(
        decrypt_chunks(tables.sealed_chunks.distinct(), tables.deliveries)
    )


def to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of plain deliveries with typed values, epoch days and start years."""
    return lines.to_observations(load_plain_lines(Tables(spark, data_dir)))


def unpack_delivery_archives(
    spark: SparkSession,
    data_dir: str,
    unwrap: UnwrapFn = unwrap_with_openssl,
    upload_dir: str | None = None,
) -> DataFrame:
    """Unpack and report on each archive in `delivery_archives`, or in `upload_dir`.

    Each row has either the archive's first error or its content: the `kind`, the `descriptor`, and
    the chunks, lines and digest of the data. To build from archives, use the tables yielded by
    `archives.unpacked`, which also include the keys.
    """
    tables = Tables(spark, data_dir)
    if upload_dir:
        opened_archives = archives.open_archive_files(
            archives.list_packages(spark, upload_dir)
        )
    else:
        opened_archives = archives.open_archive_table(tables.delivery_archives)
    with archives.unpacked(opened_archives, tables.store_keys, unwrap) as (
        report,
        deliveries,
        chunks,
    ):
        digests = materialize(compute_content_digests(chunks, deliveries))
    return report.join(digests, "delivery_id", "left").drop("delivery_id")
