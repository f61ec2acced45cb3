"""Exactly-once micro-batches over plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import short_lived_scratch
from regvault.sources.output import Attempt, Output


def start_stream(
    stream: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, Attempt], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch and commit its writes together with the batch ID.

    If Spark replays a committed batch after a failure, it is detected by its ID and skipped.
    Without a trigger `interval` such as '5 seconds', the query stops once it has processed all
    available input. Scratch tables are scoped to the batch that creates them.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if not output.has_batch(batch_id):
            attempt = output.begin()
            with short_lived_scratch(output.spark):
                process_batch(batch, attempt)
            attempt.commit(batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{output.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streaming upserts, with one row per key.

    `merge` holds an aggregate for each non-key column, such as a sum or max, which must not depend
    on row order or batching. Each batch appends only the keys it updates, and readers merge the
    parts. Parts are compacted in tiers on disk, so a key is rarely rewritten.
    """

    name: str
    schema: str
    keys: Sequence[str]
    merge: Sequence[str]

    def read(self, output: Output) -> DataFrame:
        return self._merged(output.read(self.name, self.schema))

    def upsert(self, updates: DataFrame, attempt: Attempt) -> None:
        to_compact = attempt.take_parts(self.name, self.schema, attempt.n_settled_parts)
        attempt.append(self.name, self._merged(union_by_name(to_compact, updates)))

    def _merged(self, df: DataFrame) -> DataFrame:
        return aggregate_by(df, self.keys, *self.merge)
