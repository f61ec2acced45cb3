"""Parallel deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1996).

Each round credits every queue with a `quantum`, its share of one window. A queue takes a turn once
its deficit covers a full `run`, and carries the remainder over. A large queue's run equals its
quantum, so it is served every round; a small queue accumulates credit over several. Credit uses
integer arithmetic, so the state before any round can be computed exactly without simulating earlier
rounds. Each task schedules one epoch of consecutive rounds, identified by the `stretch` column.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regvault.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
    expand_runs,
)
from regvault.runtime.frames import aggregate_by, sum_column
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import (
    BLOCK_COLUMN,
    join_on_derived_keys,
    with_running_aggregate,
)

CREDIT_PER_TOKEN = 2**32

_PLAN_SCHEMA = "row long, pieces array<struct<start long, length long, sequence_id long, offset long>>"
_EPOCHS_PER_BLOCK = 10_000


def with_credits(queues: DataFrame, window: int, min_run: int) -> DataFrame:
    """Compute each queue's `quantum`, `run` and initial `deficit` from its `total` and `weight`.

    Weights must be integers. Queues that accumulate credit start with a hash-based fraction of a
    run as jitter; otherwise they would all be served in the same rounds.
    """
    total_weight = max(sum_column(queues, "weight"), 1)
    quantum = f"({_widen('weight')} * {window * CREDIT_PER_TOKEN} + {total_weight - 1}) DIV {total_weight}"
    run = f"greatest(quantum, least(total, {max(min_run, 1)}) * {CREDIT_PER_TOKEN})"
    return (
        queues.selectExpr("queue", "total", f"{quantum} AS quantum")
        .selectExpr("queue", "quantum", f"{run} AS run")
        .selectExpr("*", "pmod(xxhash64(queue), run - quantum + 1) AS deficit")
    )


def plan_turns(queued_docs: DataFrame, window: int, n_rounds: int) -> DataFrame:
    """Return the `pieces` of each `row` for every epoch of `n_rounds` rounds it is scheduled in.

    Input rows need `doc_tokens`, `queue`, `position` in the queue, and the `with_credits` columns.
    """
    segments = materialize(_split_rows_by_epoch(queued_docs, n_rounds))
    epoch_sizes = aggregate_by(segments, ["stretch"], "sum(length) AS n").selectExpr(
        "*", "0 AS stream", f"stretch DIV {_EPOCHS_PER_BLOCK} AS {BLOCK_COLUMN}"
    )
    epoch_ends = with_running_aggregate(
        epoch_sizes, ["stream"], ["stretch"], "sum", stop="n"
    )
    with_offsets = join_on_derived_keys(
        segments, epoch_ends.selectExpr("stretch", "stop - n AS origin"), ["stretch"]
    )

    def schedule_epoch(epoch_segments: pa.Table) -> pa.Table:
        return _pieces(epoch_segments, window)

    return with_offsets.groupBy("stretch").applyInArrow(schedule_epoch, _PLAN_SCHEMA)


def _widen(expr: str) -> str:
    """Cast to decimal, since multiplying tokens or rounds by credit can overflow 64 bits."""
    return f"CAST({expr} AS decimal(19))"


def _split_rows_by_epoch(queued_docs: DataFrame, n_rounds: int) -> DataFrame:
    """Split rows into per-epoch segments (`start`, `length`), with the queue state at each start.

    `room` is the credit from the segment start to the end of the turn. `owed` is the credit the
    queue still needed for that turn at the start of the epoch, minus one.
    """

    def turn_expr(position: str) -> str:
        return f"(({_widen(f'{position} + 1')} * {CREDIT_PER_TOKEN} - 1) DIV run)"

    def required_credit_expr(turn: str) -> str:
        return f"({_widen(f'{turn} + 1')} * run - deficit - 1)"

    def epoch_expr(turn: str) -> str:
        return f"{required_credit_expr(turn)} DIV quantum DIV {n_rounds}"

    def accrued_credit_expr(epoch: str) -> str:
        return f"{_widen(f'({epoch}) * {n_rounds}')} * quantum"

    def tokens_before_expr(epoch: str) -> str:
        return f"{_widen(f'({accrued_credit_expr(epoch)} + deficit) DIV run')} * run DIV {CREDIT_PER_TOKEN}"

    first_turn = turn_expr("position")
    last_turn = turn_expr("position + doc_tokens - 1")
    epochs = f"""IF(quantum * {n_rounds} >= run,
        sequence({epoch_expr(first_turn)}, {epoch_expr(last_turn)}),
        transform(sequence({first_turn}, {last_turn}), turn -> {epoch_expr("turn")}))"""
    return (
        queued_docs.selectExpr("*", f"explode_outer({epochs}) AS stretch")
        .selectExpr("*", f"greatest({tokens_before_expr('stretch')}, position) AS head")
        .selectExpr("*", f"{required_credit_expr(turn_expr('head'))} AS needed")
        .selectExpr(
            *("row", "queue", "position", "quantum", "run", "stretch"),
            "head - position AS start",
            f"least({tokens_before_expr('stretch + 1')}, position + doc_tokens) - head AS length",
            f"bigint(needed + deficit + 1 - {_widen('head')} * {CREDIT_PER_TOKEN}) AS room",
            f"bigint(needed - {accrued_credit_expr('stretch')}) AS owed",
        )
    )


def _pieces(segments: pa.Table, window: int) -> pa.Table:
    """Interleave one epoch's turns by round and split them at sequence and document boundaries."""
    segments = segments.sort_by([("queue", "ascending"), ("position", "ascending")])
    start, length, credit_left, credit_needed, run, quantum = (
        segments[name].to_numpy()
        for name in ("start", "length", "room", "owed", "run", "quantum")
    )
    segment_idx, turn = expand_runs(
        1 - (credit_left - length * CREDIT_PER_TOKEN) // run
    )
    ends = np.minimum(
        (credit_left[segment_idx] + turn * run[segment_idx]) // CREDIT_PER_TOKEN,
        length[segment_idx],
    )
    sizes = np.where(turn == 0, ends, np.diff(ends, prepend=0))
    by_round = np.argsort(
        (credit_needed[segment_idx] + turn * run[segment_idx]) // quantum[segment_idx],
        kind="stable",
    )
    offsets = np.empty_like(sizes)
    offsets[by_round] = (
        segments["origin"][0].as_py() + sizes_to_offsets(sizes[by_round])[:-1]
    )

    turn_idx, step = expand_runs(
        (offsets + sizes - 1) // window - offsets // window + 1
    )
    sequence_id = offsets[turn_idx] // window + step
    turn_ends = (offsets + sizes)[turn_idx]
    piece_starts = np.maximum(offsets[turn_idx], sequence_id * window)
    pieces = to_struct_array(
        start=(start[segment_idx] + ends)[turn_idx] - (turn_ends - piece_starts),
        length=np.minimum(turn_ends, (sequence_id + 1) * window) - piece_starts,
        sequence_id=sequence_id,
        offset=piece_starts % window,
    )
    return pa.table(
        {
            "row": segments["row"],
            "pieces": to_list_array(segment_idx[turn_idx], pieces, len(segments)),
        }
    )
