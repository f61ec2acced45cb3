"""Atomic commits across multiple output tables.

Each run writes to its own directories, `TABLE/attempt=ID`, then adds a small manifest under
`_commits` that lists the committed directories. Readers start from the latest manifest.
Output from a failed run is never visible, a rerun supersedes it, and nothing is overwritten or
deleted. An output directory supports only one writer at a time.
"""

import copy
import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regvault.runtime.folders import Location
from regvault.runtime.frames import empty_dataframe
from regvault.runtime.scratch import new_scratch_path
from regvault.runtime.session import run_concurrently

PARTS_PER_MERGE = 16

_EMPTY_COMMIT = {"tables": {}, "replaced": [], "batch_id": None, "whole_job": None}

_log = logging.getLogger(__name__)


class Output:
    """The committed tables in an output directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))
        self._n_commits = self._count_commits()
        self._head = _EMPTY_COMMIT
        if self._n_commits:
            self._head = json.loads(self._commit_file(self._n_commits).read_text())

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Output":
        """Open the output at `root`, defaulting to a new scratch directory."""
        return cls(spark, root or new_scratch_path(spark, "output"))

    def snapshot(self) -> "Output":
        """Return a view pinned to the current commit, unaffected by this object's later commits."""
        return copy.copy(self)

    @property
    def table_names(self) -> list[str]:
        return sorted(self._head["tables"])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch has already been committed."""
        return self._head["batch_id"] is not None and batch_id <= self._head["batch_id"]

    def note(self, key: str) -> Any:
        """Return the latest committed metadata value for `key`, or None if it is not set."""
        return self._head.get("notes", {}).get(key)

    def attempts(self, name: str) -> list[str]:
        """Return the IDs of the attempts that make up a table, oldest first."""
        return list(self._head["tables"].get(name, []))

    def folders(self, name: str) -> list[str]:
        """Return a table's committed directories, oldest first."""
        return [self.folder(name, attempt_id) for attempt_id in self.attempts(name)]

    def folder(self, name: str, attempt_id: str) -> str:
        return f"{self.root}/{name}/attempt={attempt_id}"

    def read(
        self, name: str, schema: str | StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table's committed rows, or return an empty DataFrame if it was never written."""
        if not (paths := self.folders(name)):
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.format(file_format).schema(schema)
        return reader.load(paths)

    def read_partitioned(
        self, name: str, schema: str, relative_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a partitioned Parquet table, including the `attempt` that wrote each row.

        If `relative_paths` is given, only those paths under the table directory are listed.
        """
        schema = f"{schema}, attempt string"
        paths = self.folders(name)
        if relative_paths is not None:
            paths = [f"{self.root}/{name}/{path}" for path in relative_paths]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*paths)

    def read_over(self, name: str, schema: str, base_df: DataFrame) -> DataFrame:
        """Return the external table `base_df` with this output's appends or replacement applied."""
        if name in self._head["replaced"]:
            return self.read(name, schema)
        return (
            base_df.unionByName(self.read(name, schema))
            if self.folders(name)
            else base_df
        )

    def begin(self) -> "Attempt":
        """Start a write attempt on top of the current commit."""
        return Attempt(self, self._head | {"whole_job": None}, self._n_commits + 1)

    def begin_afresh(self, job: str) -> "Attempt":
        """Start a full refresh whose commit replaces all output from the job's previous run.

        The directory must belong exclusively to this job, so another job's tables are never hidden.
        """
        if self._n_commits and self._head["whole_job"] != job:
            raise ValueError(f"{self.root} holds the output of another job than {job}")
        return Attempt(self, _EMPTY_COMMIT | {"whole_job": job}, self._n_commits + 1)

    def replace(self, **tables: DataFrame) -> None:
        """Replace the contents of the given tables in a single commit."""
        attempt = self.begin()
        attempt.write(replace=tables)
        attempt.commit()

    def publish(self, head: dict, attempt_id: str) -> None:
        """Write the next commit manifest. Fails if another writer has committed in the meantime."""
        commit_file = self._commit_file(self._n_commits + 1)
        commit_file.publish_text(
            json.dumps(head), via=f"{self.root}/_commits/{attempt_id}.unfinished"
        )
        self._n_commits += 1
        self._head = head
        _log.info("commit %d in %s", self._n_commits, self.root)

    def _commit_file(self, commit_number: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{commit_number:010}.json")

    def _count_commits(self) -> int:
        """Count commits by exponential search. Numbers are contiguous, so no listing is needed."""
        count, step = 0, 1
        while step:
            if self._commit_file(count + step).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        return count


class Attempt:
    """Staged table writes that are not visible to readers until `commit`."""

    def __init__(self, output: Output, head: dict, commit_number: int):
        self.id = uuid4().hex
        self.spark = output.spark
        self._output = output
        self._head = head
        self._tables = dict(head["tables"])
        self._replaced = set(head["replaced"])
        self._number = commit_number

    @property
    def n_settled_parts(self) -> int:
        """The number of a table's oldest parts that this commit excludes from compaction.

        The newest parts are compacted whenever a digit of the commit number carries in base
        `PARTS_PER_MERGE`. Both the part count and the write amplification therefore grow
        logarithmically with the number of commits.
        """
        return _digit_sum(self._number, PARTS_PER_MERGE) - 1

    def note(self, **metadata: Any) -> None:
        """Stage small metadata values to be committed with the tables."""
        self._head = self._head | {"notes": self._head.get("notes", {}) | metadata}

    def take_parts(self, name: str, schema: str, n_kept: int) -> DataFrame:
        """Remove all but the oldest `n_kept` parts from a table and return the removed rows."""
        parts = self._tables.get(name, [])
        self._tables[name] = parts[:n_kept]
        if not (
            removed_paths := [
                self._output.folder(name, part) for part in parts[n_kept:]
            ]
        ):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*removed_paths)

    def claim(self, name: str, replace: bool = False) -> str:
        """Register an append to or replacement of a table and return the directory to write to."""
        if replace:
            self._replaced.add(name)
        self._tables[name] = [*([] if replace else self._tables.get(name, [])), self.id]
        return self._output.folder(name, self.id)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a Parquet table."""
        df.write.parquet(self.claim(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the contents of a Parquet table."""
        df.write.parquet(self.claim(name, replace=True))

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Replace and append to multiple tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in (replace or {}).items()),
            *(partial(self.append, name, df) for name, df in (append or {}).items()),
        )

    def compact(
        self, name: str, schema: str | None = None, file_format: str = "parquet"
    ) -> None:
        """Compact an unpartitioned table's newest parts so appends don't accumulate directories."""
        parts = self._tables.get(name, [])
        n_kept = self.n_settled_parts
        if (
            len(
                source_paths := [
                    self._output.folder(name, part) for part in parts[n_kept:]
                ]
            )
            > 1
        ):
            compacted_id = uuid4().hex
            df = self.spark.read.load(source_paths, file_format, schema).hint(
                "rebalance"
            )
            df.write.save(self._output.folder(name, compacted_id), file_format)
            self._tables[name] = [*parts[:n_kept], compacted_id]

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all staged writes. Streaming jobs pass the ID of the completed micro-batch."""
        head = self._head | {"tables": self._tables, "replaced": sorted(self._replaced)}
        if batch_id is not None:
            head["batch_id"] = batch_id
        self._output.publish(head, self.id)


def get_table_relative_paths(
    name: str, paths: Sequence[str] | None
) -> list[str] | None:
    """Filter output paths to those under a table's directory and make them relative to it."""
    return paths and [
        path[len(name) + 1 :] for path in paths if path.startswith(f"{name}/")
    ]


def _digit_sum(number: int, base: int) -> int:
    return number % base + _digit_sum(number // base, base) if number else 0
