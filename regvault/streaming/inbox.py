"""Run builds on tar packages as they are uploaded.

In addition to the build tables, the output has a `packages` table that records the `problem` of
each package that failed to unpack. Each batch commits all tables atomically, so every upload is
built exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.functions.metadata import DEFAULT_LANGUAGE
from regvault.plans.build import (
    compact_reports,
    prepare_build,
    read_outcomes,
    read_rows,
    write_build,
)
from regvault.plans.mapping import Issuer
from regvault.plans.validation import Scope
from regvault.runtime.folders import Location
from regvault.runtime.frames import union_by_name
from regvault.sources import archives
from regvault.sources.key_wrap import UnwrapFn, unwrap_with_openssl
from regvault.sources.output import Attempt, Output
from regvault.sources.tables import Tables
from regvault.streaming.batches import start_stream

PACKAGES_SCHEMA = """
    delivery_id bigint, archive_id bigint, store string, dataset string, problem string"""

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class IntakeContext:
    """Inputs, output and settings for builds. `tables` provides keys, unit types and pseudonyms."""

    tables: Tables
    output: Output
    issuer: Issuer | None = None
    unwrap: UnwrapFn = unwrap_with_openssl
    language: str = DEFAULT_LANGUAGE

    def watch_table(
        self, uploads: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Build the packages in a stream with the `delivery_archives` schema."""
        return self._start(uploads, archives.open_archive_table, interval)

    def watch_folder(
        self,
        inbox: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Build each `STORE/DATASET.tar` or `STORE/ID/DATASET.tar` file that arrives in `inbox`.

        The stream carries only paths; tasks read the contents. A file must be complete before it
        gets its final name, and may be of any age. Each path is processed once, so a dataset's next
        package needs a new `ID`. Files in the inbox are never moved or deleted.
        """
        spark = self.tables.spark
        root = str(Location(spark, inbox))
        file_stream = spark.readStream.load(
            root,
            "binaryFile",
            _FILE_SCHEMA,
            recursiveFileLookup=True,
            pathGlobFilter="*.tar",
            maxFileAge="36500d",
            **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}),
        )

        def open_batch(files: DataFrame) -> archives.OpenedPackages:
            # An empty file triggers a batch but yields no row. It still counts as a failed upload.
            empty_files = (
                archives.list_packages(spark, root).where("size = 0").drop("size")
            )
            unreported = empty_files.join(
                packages(self.output), "delivery_id", "left_anti"
            )
            batch_packages = archives.parse_package_paths(files, root)
            return archives.open_archive_files(
                union_by_name(batch_packages, unreported)
            )

        paths = file_stream.selectExpr(
            "path AS file", "modificationTime AS received_at"
        )
        return self._start(paths, open_batch, interval)

    def build(self, opened_packages: archives.OpenedPackages, attempt: Attempt) -> None:
        """Unpack and build each package atomically, and record all of them in `packages`."""
        current_tables = self.tables.having()
        scope = Scope(("sealed", "metadata"), language=self.language)
        with archives.unpacked(
            opened_packages, current_tables.store_keys, self.unwrap
        ) as (report, valid_deliveries, chunks):
            batch_tables = current_tables.having(
                deliveries=valid_deliveries, sealed_chunks=chunks
            )
            write_build(prepare_build(batch_tables, scope, self.issuer), attempt)
        attempt.append(
            "packages", report.drop("kind", "descriptor", "n_chunks", "n_lines")
        )

    def _start(
        self,
        uploads: DataFrame,
        open_batch: Callable[[DataFrame], archives.OpenedPackages],
        interval: str | None,
    ) -> StreamingQuery:
        def build_batch(batch: DataFrame, attempt: Attempt) -> None:
            self.build(open_batch(batch), attempt)
            compact_reports(attempt)
            attempt.compact("packages", PACKAGES_SCHEMA)

        return start_stream(uploads, self.output, build_batch, interval)


def packages(output: Output) -> DataFrame:
    """Return each package's `outcome`: its `problem`, 'rejected' (with `reasons`) or 'built'."""
    outcomes = read_outcomes(output).select(
        "delivery_id", "status", "reasons", "n_rows"
    )
    return (
        output.read("packages", PACKAGES_SCHEMA)
        .join(outcomes, "delivery_id", "left")
        .selectExpr(
            "* EXCEPT (problem, status)",
            "coalesce(problem, IF(status = 'built', 'built', 'rejected')) AS outcome",
        )
    )


def results(output: Output) -> DataFrame:
    """Return the rows written for each package, plus one row for each package without data."""
    package_columns = ["archive_id", "store", "dataset", "outcome"]
    all_packages = packages(output)
    rows = read_rows(output, all_packages.select("delivery_id", *package_columns))
    without_rows = all_packages.where("n_rows IS NULL").select(*package_columns)
    return union_by_name(without_rows, rows.drop("attempt", "delivery_id"))
