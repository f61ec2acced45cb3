"""Pack documents into training sequences that each follow a target mixture of sources.

Each source is a queue of tokens. Deficit round-robin merges the queues into one stream, which is
split into sequences. Each task simulates a range of rounds using only document lengths, starting
from the deficits left by the previous range, so the result matches a sequential run.
The tokens themselves are written once and shuffled once, when they are joined with the plan.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.llm.arrays import apply_text_udf
from regvault.llm.frames import numbers, string_array_literal, uniform_hash
from regvault.llm.round_robin import plan_turns, with_credits
from regvault.llm.tokenization import TextEncoder, to_binary_array
from regvault.runtime.frames import aggregate_by, sum_column
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import (
    BLOCK_COLUMN,
    MAX_ROWS_PER_WINDOW,
    join_on_derived_keys,
    with_running_aggregate,
)

PIECES_SCHEMA = """doc_id long, source string, doc_tokens long, start long, length long, sequence_id long,
    offset long, ids binary"""

_TEXT_BYTES_PER_BATCH = 8 * 2**20
_ROWS_PER_BATCH = 1000


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing documents into sequences of `window` tokens.

    `weights` maps each source to its target proportion; the None key covers all unlisted sources.
    If omitted, the corpus proportions are used, so no source is exhausted early. In that case each
    source has its own queue and deficit, however many there are, and none is collected to the driver.

    A source whose share of a window is under `min_run` tokens accumulates its deficit until it can
    emit that many, which limits document fragmentation. After every round, each source is within
    one run of its target. `seed` randomizes document order within each queue. `rounds_per_task`
    does not affect the result.
    """

    window: int = 2048
    end_id: int = 1
    weights: Mapping[str | None, float] | None = None
    min_run: int = 64
    seed: int = 0
    rounds_per_task: int = 128


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Split `documents` (`doc_id`, `text`, `source`) into pieces and assign each to a sequence.

    A document is encoded as its token ids plus the end token, `doc_tokens` in total. A piece holds
    `length` tokens from `start`, stored in `ids` as little-endian 32-bit integers, and is placed at
    `offset` in its sequence. Every token is in exactly one piece, and all sequences but the last
    are full.

    Null or empty text produces only the end token, and long text spans as many sequences as needed.
    A null source is treated as unlisted. Every row is packed, including duplicates and null ids.
    Empty input produces no pieces, and other columns are ignored.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text("utf-8"), settings.end_id)
    bytes_per_id = encoder.id_type.itemsize
    encoded = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.expr(uniform_hash(str(settings.seed), "doc_id", "text")).alias("place"),
        apply_text_udf(encoder, "binary", n_bytes=_TEXT_BYTES_PER_BATCH).alias("ids"),
    )
    # Row ids are arbitrary and nondeterministic, so materialize them before use.
    tokens = materialize(
        encoded.selectExpr(
            "*",
            f"length(ids) DIV {bytes_per_id} AS doc_tokens",
            "monotonically_increasing_id() AS row",
        )
    )
    n_ids = "aggregate(pieces.length, 0L, (total, length) -> total + length)"
    planned_pieces = _plan_pieces(tokens.drop("ids"), settings).join(tokens, "row")
    return planned_pieces.selectExpr(
        "doc_id",
        "source",
        "doc_tokens",
        "pieces",
        f"substring(ids, {bytes_per_id} * pieces[0].start + 1, {bytes_per_id} * {n_ids}) AS ids",
    ).mapInArrow(partial(_split_into_pieces, encoder.id_type), PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with its `n_tokens` and `ids`.

    A sequence is padded to `window`, unless its length is a power of two.
    """
    ordered_ids = "sort_array(collect_list(struct(offset, ids))).ids"
    sequences = aggregate_by(
        pieces,
        ["sequence_id"],
        "sum(length) AS n_tokens",
        f"aggregate({ordered_ids}, X'', (head, ids) -> head || ids) AS ids",
    )
    padded_ids = f"rpad(ids, {4 * window}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    return sequences.withColumn(
        "ids", F.expr(f"IF(bit_count(n_tokens) = 1, ids, {padded_ids})")
    )


def _plan_pieces(doc_lengths: DataFrame, settings: PackingSettings) -> DataFrame:
    """Plan the pieces of each row, grouped by the range of rounds that consumes them."""
    queue_expr = "coalesce('+' || source, '')"
    weight_expr = "sum(doc_tokens)"
    if (weights := settings.weights) is not None:
        named_sources = sorted(weights.keys() - {None})
        total_weight = sum(map(abs, weights.values())) or 1
        scaled_weights = (
            math.ceil(weights.get(name, 0) / total_weight * 2**52)
            for name in [None, *named_sources]
        )
        queue_expr = f"coalesce(array_position({string_array_literal(named_sources)}, source), 0)"
        weight_expr = f"{numbers(scaled_weights, 'long')}[int(queue)]"
    doc_lengths = doc_lengths.selectExpr("*", f"{queue_expr} AS queue")
    agg_exprs = [
        "sum(doc_tokens) AS total",
        "count(*) AS n_rows",
        f"{weight_expr} AS weight",
    ]
    queues = materialize(aggregate_by(doc_lengths, ["queue"], *agg_exprs))
    if not queues.where("weight <= 0").isEmpty():
        raise ValueError(
            "every source needs a positive weight, of its own or under None"
        )

    credits = with_credits(queues, settings.window, settings.min_run)
    queued_docs = join_on_derived_keys(
        _compute_queue_positions(doc_lengths, sum_column(queues, "n_rows")),
        credits,
        ["queue"],
    )
    return plan_turns(queued_docs, settings.window, settings.rounds_per_task)


def _compute_queue_positions(doc_lengths: DataFrame, n_rows: int) -> DataFrame:
    """Compute the `position` of each row's first token in its queue."""
    n_partitions = int(
        doc_lengths.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_blocks = max(n_partitions, n_rows // MAX_ROWS_PER_WINDOW)
    blocks = doc_lengths.selectExpr("*", f"floor(place * {n_blocks}) AS {BLOCK_COLUMN}")
    end_offsets = with_running_aggregate(
        blocks, ["queue"], ["place", "source", "row"], "sum", stop="doc_tokens"
    )
    return end_offsets.selectExpr(
        "row", "queue", "doc_tokens", "stop - doc_tokens AS position"
    )


def _split_into_pieces(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            pieces = pa.RecordBatch.from_struct_array(rows["pieces"].flatten())
            ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), id_type).astype(
                "<u4"
            )
            docs = rows.drop_columns(["pieces", "ids"]).take(
                rows["pieces"].value_parent_indices()
            )
            yield pa.record_batch(
                [
                    *docs.columns,
                    *pieces.columns,
                    to_binary_array(ids, pieces["length"].to_numpy()),
                ],
                [*docs.column_names, *pieces.column_names, "ids"],
            )
