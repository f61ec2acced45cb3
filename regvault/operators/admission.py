"""Decide which queued release requests are granted, in one pass regardless of their dependencies.

A request is granted if its manifest lists exactly the pending changes, which depend on earlier
requests. A store's requests must therefore be decided in order, but most of the work can run in
parallel:

1. Each dataset's events are applied to every state it could be in, since any claim (manifest
   entry) on it may be granted or refused. Each event becomes a small transition table (`moves`)
   between indexed states, with deltas for the store's pending, incomplete and approved counts.
2. Most events have only one possible input state and are aggregated into one summary per request.
   The rest form the dataset's `script`. Datasets with identical scripts, such as those of a large
   resubmitted manifest, are grouped into one cohort.
3. One ordered scan per store reads the summaries and cohort transitions, tracking two counts and
   each cohort's state index. It reads no jobs, changes or entries and is independent of the
   transition rules.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame

from regvault.functions.sql import evaluate_once, let, struct_expr, scan_left
from regvault.functions.versions import DATASET_KEY, change_severity, update_type
from regvault.operators.standing import (
    CHANGE,
    ENTRY_KEY_TYPE,
    DATASET_STATE_TYPE,
    matches_approved_change,
    is_incomplete,
    is_pending,
    standing_after,
)
from regvault.runtime.frames import aggregate_by
from regvault.runtime.rows import map_rows

VERDICTS_SCHEMA = """
    store string, epoch bigint, job_id bigint, turn bigint, n_listed int, description string,
    update_type string, outcome string"""

_COUNT_COLUMNS = ["pending", "incomplete", "approved"]
_TRANSITION_TYPE = (
    "struct<pending int, incomplete int, approved int, if_granted int, if_refused int>"
)
_REQUEST_TYPE = "struct<job_id bigint, turn bigint, n_listed int, description string>"


def judge_requests(histories: DataFrame) -> DataFrame:
    """Return the `outcome` and `update_type` of each valid request in `build_dataset_histories`."""
    sorted_df = (
        summarize_release_requests(histories)
        .repartition("store")
        .sortWithinPartitions("store", "epoch", "is_summary", "place")
    )
    return map_rows(sorted_df, _scan_stores, VERDICTS_SCHEMA)


def summarize_release_requests(histories: DataFrame) -> DataFrame:
    """Build the ordered scan's input: a summary per `epoch` and the `moves` of each `cohort`."""
    # A request never changes state, even for a same-named dataset that is awaiting its outcome.
    is_state_dependent = """step.request IS NULL
        AND (size(step.moves) > 1 OR i < size(steps) - 1 AND step.moves[0].if_refused > 0)"""
    deltas = {
        name: f"IF({is_state_dependent}, 0, step.moves[0].{name})"
        for name in _COUNT_COLUMNS
    }
    summary = struct_expr(
        epoch="step.epoch", request="step.request", reach="step.reach", **deltas
    )
    script = f"""transform(filter(steps, (step, i) -> {is_state_dependent}),
        step -> struct(step.epoch, step.moves))"""
    script_and_summaries = "arrays_zip(array(NULL) || shares, array(script))"
    contributions = (
        _enumerate_possible_steps(histories)
        .selectExpr(
            *DATASET_KEY,
            evaluate_once(
                shares=f"transform(steps, (step, i) -> {summary})", script=script
            ),
        )
        .selectExpr(*DATASET_KEY, f"inline({script_and_summaries}) AS (share, script)")
        .where("share IS NOT NULL OR size(script) > 0")
    )
    totals = aggregate_by(
        contributions,
        ["store", "share.epoch AS epoch", "script"],
        "min(name) AS cohort",
        "count(*) AS n_datasets",
        "max(share.request) AS request",
        f"{update_type('max(share.reach)')} AS update_type",
        *(f"sum(share.{name}) AS {name}" for name in _COUNT_COLUMNS),
    )
    return totals.selectExpr(
        "* EXCEPT (script)", "posexplode_outer(script) AS (place, step)"
    ).selectExpr(
        "* EXCEPT (epoch, step)",
        "coalesce(epoch, step.epoch) AS epoch",
        "step IS NULL AS is_summary",
        "step.moves",
    )


def _enumerate_possible_steps(histories: DataFrame) -> DataFrame:
    """Build each dataset's `steps`: one for its initial state and one per event."""
    initial_transition = f"struct(int({is_pending('initial')}), int({is_incomplete('initial')}), 0, 0, 0)"
    initial_acc = struct_expr(
        standings="array(initial)",
        moves=f"CAST(array({initial_transition}) AS array<{_TRANSITION_TYPE}>)",
    )
    request = (
        "struct(event.job_id, event.turn, event.n_listed, event.change.description)"
    )
    step = struct_expr(
        epoch="coalesce(event.epoch, 0)",
        request=f"""CAST(IF(event.is_job AND event.n_listed IS NOT NULL, {request}, NULL)
            AS {_REQUEST_TYPE})""",
        reach=f"IF(NOT event.is_job, {change_severity('event.change.operation')}, NULL)",
        moves="fork.moves",
    )
    branches = scan_left("outlines", initial_acc, _branch_states)
    return _with_signatures(
        histories.where("size(events) > 0 OR initial.change IS NOT NULL")
    ).selectExpr(
        *DATASET_KEY,
        evaluate_once(
            steps=f"zip_with(array(NULL) || events, {branches}, (event, fork) -> {step})"
        ),
    )


def _with_signatures(histories: DataFrame) -> DataFrame:
    """Reduce the events (as `outlines`) and `initial` to the fields that can affect an outcome.

    A description is only relevant to claims that reference it, and a `meaning` only to patches
    that share it. Each is replaced by the `turn` of the last such event, which serves as both its
    id and its expiry. States that differ only in expired values are then deduplicated, so the set
    of possible states stays small over any number of releases.
    """
    claims = "reverse(filter(events, event -> NOT event.is_job))"
    patches = "reverse(filter(events, event -> event.operation = 'PATCH_METADATA'))"
    lookup_arrays = evaluate_once(
        claim_turns=f"{claims}.turn",
        descriptions=f"{claims}.change.description",
        patch_turns=f"{patches}.turn",
        meanings=f"{patches}.entry.meaning",
    )
    description_template = "get(claim_turns, int(array_position(descriptions, {})) - 1)"
    meaning_template = "get(patch_turns, int(array_position(meanings, {})) - 1)"
    signature = struct_expr(
        **{
            name: f"event.{name}"
            for name in ("turn", "is_job", "operation", "refusal", "file")
        },
        change=_change_signature("event.change", description_template),
        entry=_entry_signature("event.entry", meaning_template),
        is_held="false",
    )
    return histories.selectExpr("*", lookup_arrays).selectExpr(
        *DATASET_KEY,
        "events",
        evaluate_once(
            initial=_state_signature("initial", description_template, meaning_template),
            outlines=f"transform(events, event -> {signature})",
        ),
    )


def _change_signature(change: str, description_template: str) -> str:
    description = f"string({description_template.format(f'{change}.description')})"
    signature = (
        f"struct(NULL, {description}, {change}.operation, {change}.release_status)"
    )
    return f"IF({change} IS NULL, NULL, CAST({signature} AS {CHANGE}))"


def _entry_signature(entry: str, meaning_template: str) -> str:
    meaning = f"string(coalesce({meaning_template.format(f'{entry}.meaning')}, 0))"
    signature = f"struct(NULL, NULL, {meaning}, {entry}.unit_type)"
    return f"IF({entry} IS NULL, NULL, CAST({signature} AS {ENTRY_KEY_TYPE}))"


def _state_signature(
    state: str, description_template: str, meaning_template: str
) -> str:
    """Build a state's signature. The templates map a description or `meaning` to a `turn`."""
    return f"""CAST(struct(
        {state}.released_status,
        {_change_signature(f"{state}.change", description_template)},
        {_entry_signature(f"{state}.current_entry", meaning_template)},
        {_entry_signature(f"{state}.draft_entry", meaning_template)},
        IF({state}.draft_file IS NULL, NULL, struct(NULL, NULL)),
        NULL) AS {DATASET_STATE_TYPE})"""


def _branch_states(state: str, event: str) -> str:
    """Build the possible states (`standings`) after an event and the transitions to them."""
    null_if_expired = f"nullif(greatest(bigint({{}}), {event}.turn), {event}.turn)"
    pruned_state = _state_signature("exact", null_if_expired, null_if_expired)
    prev_states = f"{state}.standings"
    transition = struct_expr(
        **{
            name: f"IF({event}.is_job, int({predicate('reached[k]')}) - int({predicate('one')}), 0)"
            for name, predicate in (
                ("pending", is_pending),
                ("incomplete", is_incomplete),
            )
        },
        approved=f"int(NOT {event}.is_job AND {matches_approved_change('one', event)})",
        if_granted="int(array_position(possible, reached[k])) - 1",
        if_refused=f"int(array_position(possible, element_at(reached, k - size({prev_states})))) - 1",
    )
    return let(
        struct_expr(
            standings="possible",
            moves=f"transform({prev_states}, (one, k) -> {transition})",
        ),
        reached=f"""transform(
            transform({prev_states}, one -> {standing_after("one", event)})
                || IF({event}.is_job, array(), {prev_states}),
            exact -> {pruned_state})""",
        possible="array_distinct(reached)",
    )


class _CohortStateIndex(NamedTuple):
    """A cohort's state index for each outcome of the request that ended an `epoch`."""

    epoch: int | None = None
    if_granted: int = 0
    if_refused: int = 0


def _scan_stores(rows: Iterator[dict]) -> Iterator[dict]:
    for _, store_rows in groupby(rows, key=itemgetter("store")):
        yield from _scan_store(store_rows)


def _scan_store(rows: Iterator[dict]) -> Iterator[dict]:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    granted = set()
    cohorts = {}
    for row in rows:
        if row["is_summary"]:
            deltas, multiplier = row, 1
        else:
            prev = cohorts.get(row["cohort"], _CohortStateIndex())
            deltas = row["moves"][
                prev.if_granted if prev.epoch in granted else prev.if_refused
            ]
            multiplier = row["n_datasets"]
            cohorts[row["cohort"]] = _CohortStateIndex(
                row["epoch"], deltas["if_granted"], deltas["if_refused"]
            )
        for name in _COUNT_COLUMNS:
            counts[name] += multiplier * deltas[name]
        if request := row["request"]:
            outcome = _get_request_outcome(request["n_listed"], **counts)
            counts["approved"] = 0
            if outcome == "completed":
                counts["pending"] = 0
                granted.add(row["epoch"])
            yield row | request | {"outcome": outcome}


def _get_request_outcome(
    n_listed: int, pending: int, incomplete: int, approved: int
) -> str:
    if not n_listed == approved == pending:
        return "manifest_mismatch"
    if not pending:
        return "nothing_pending"
    return "incomplete" if incomplete else "completed"
