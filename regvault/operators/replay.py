"""Replay a job queue in parallel across all datasets and stores.

Jobs apply in order within their store, but most affect a single dataset. Only a release request
affects the whole store, and on success it publishes exactly the changes in its manifest. Each
request is therefore split into one claim per listed dataset, so every dataset's events can be
replayed independently once it is known which requests succeed. `operators.admission` determines
that up front, so the queue is replayed exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regvault.functions.metadata import ENTRY_STRUCT, get_unit_type
from regvault.functions.sql import evaluate_once, is_in, struct_expr, scan_left
from regvault.functions.versions import DATASET_KEY
from regvault.operators.admission import judge_requests
from regvault.operators.jobs import IMPORT_OPERATIONS, IS_INVALID, IS_RELEASE_REQUEST
from regvault.operators.ledger import get_released_changes
from regvault.operators.patches import semantics_expr, merge_entry
from regvault.operators.standing import (
    CHANGE,
    CLAIM_OPERATION,
    ENTRY_KEY_TYPE,
    DATASET_STATE_TYPE,
    DATASET_STATE_FIELDS,
    outcome_expr,
    standing_after,
)
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup

IS_RELEASED_CLAIM = (
    "NOT event.is_job AND outcome = 'completed' AND after.change IS NULL"
)

# Number of release requests up to and including an event.
REQUEST_COUNT_TEMPLATE = "{0}.epoch + int({0}.n_listed IS NOT NULL)"

# Events sort by their first two fields: a request's claims come just before the request itself.
_EVENT_STRUCT = """struct(turn, is_job, epoch, job_id, created_at, operation, refusal, change, entry,
    file, n_listed, coalesce(is_held, false) AS is_held)"""


def get_ledger_state(releases: DataFrame) -> DataFrame:
    """Return each dataset's release state from the ledger."""
    return get_released_changes(releases).selectExpr(
        *DATASET_KEY, "struct(version, release_status) AS released"
    )


def get_draft_change_state(draft_changes: DataFrame) -> DataFrame:
    """Return the staged `change` field of each dataset's state."""
    return draft_changes.selectExpr(
        *DATASET_KEY, "struct(pos, description, operation, release_status) AS change"
    )


def get_draft_file_state(draft_files: DataFrame) -> DataFrame:
    """Return the `draft_file` field of each dataset's state."""
    return draft_files.selectExpr(
        *DATASET_KEY, "struct(path, bigint(NULL) AS delivery_id) AS draft_file"
    )


def entry_key_expr(source: str, include_semantics: bool) -> str:
    """Build the entry key expression for a catalog row. Only patches need the semantics."""
    semantics = (
        f"to_json({semantics_expr(ENTRY_STRUCT)})" if include_semantics else "NULL"
    )
    unit_type = get_unit_type() if include_semantics else "NULL"
    return f"CAST(struct({source}, NULL, {semantics}, {unit_type}) AS {ENTRY_KEY_TYPE})"


def build_job_events(
    queue: DataFrame, draft_changes: DataFrame, builds: DataFrame
) -> DataFrame:
    """Build one event per job from `get_next_batch`, plus one claim per change a request approves.

    `builds` has each delivery's `delivery_id`, `store`, `dataset`, `kind`, `status`, `revision`,
    `path` and `entry` key. A manifest with duplicate datasets cannot match and yields no claims.
    """
    approved_change = (
        "struct(NULL, item.description, item.operation, item.release_status)"
    )
    claim = f"struct(item.name, false, '{CLAIM_OPERATION}', CAST({approved_change} AS {CHANGE}))"
    events_type = (
        f"array<struct<name string, is_job boolean, operation string, change {CHANGE}>>"
    )
    job_event = f"CAST(array(struct(target, true, operation, change)) AS {events_type})"
    claim_events = f"""IF(array_size(array_distinct(listed.name)) = n_listed,
        CAST(transform(listed, item -> {claim}) AS {events_type}), array())"""
    return _prepare_jobs(queue, draft_changes, builds).selectExpr(
        "* EXCEPT (target, operation, change, listed)",
        f"inline({job_event} || {claim_events})",
    )


def _prepare_jobs(
    queue: DataFrame, draft_changes: DataFrame, builds: DataFrame
) -> DataFrame:
    """Add the change each job would stage, and a `refusal` reason if it fails stateless checks."""
    deliveries = builds.selectExpr(
        "delivery_id",
        "store",
        "dataset AS target",
        "kind = 'metadata' AS is_patch",
        "status AS build_status",
        "revision",
        "path",
        "entry",
    )
    last_positions = aggregate_by(draft_changes, ["store"], "max(pos) AS last_pos")
    is_import = is_in("operation", IMPORT_OPERATIONS)
    approved_changes = f"""IF({IS_RELEASE_REQUEST},
        filter(manifest, item -> NOT item.release_status <=> 'DRAFT'), NULL)"""
    change = f"""struct(
        coalesce(last_pos, 0) + turn,
        IF({is_import}, revision, description),
        operation,
        CASE operation WHEN 'SET_STATUS' THEN release_status
            WHEN 'REMOVE' THEN 'PENDING_DELETE' ELSE 'DRAFT' END)"""
    return (
        join_lookup(queue, last_positions, ["store"], "left")
        .selectExpr("*", "operation = 'PATCH_METADATA' AS is_patch")
        .join(deliveries, ["delivery_id", "store", "target", "is_patch"], "left")
        .selectExpr(
            "store",
            "target",
            "turn",
            "epoch",
            "job_id",
            "created_at",
            "operation",
            f"""CASE WHEN {IS_INVALID} THEN 'invalid'
                WHEN {is_import} AND build_status IS NULL THEN 'no_delivery'
                WHEN {is_import} AND build_status != 'built' THEN 'build_failed' END AS refusal""",
            f"CAST({change} AS {CHANGE}) AS change",
            "entry",
            "struct(path, delivery_id) AS file",
            f"{approved_changes} AS listed",
            f"array_size({approved_changes}) AS n_listed",
        )
    )


def build_dataset_histories(
    facts: DataFrame, events: DataFrame, held: DataFrame | None = None
) -> DataFrame:
    """Collect each dataset's `initial` state and ordered `events`, flagging those of `held` jobs.

    The event arrays are bounded by the limit on jobs per target in a batch.
    """
    if held is None:
        events = events.selectExpr("*", "false AS is_held")
    else:
        held_flags = held.selectExpr("job_id", "true AS is_held")
        events = join_lookup(events, held_flags, ["job_id"], "left")
    state_exprs = {
        name: f"max({name})" if name in facts.columns else "NULL"
        for name in DATASET_STATE_FIELDS
    }
    if "released" in facts.columns:
        state_exprs["released_status"] = "max(released).release_status"
    return aggregate_by(
        union_by_name(
            facts, events.selectExpr(*DATASET_KEY, f"{_EVENT_STRUCT} AS event")
        ),
        DATASET_KEY,
        f"CAST({struct_expr(**state_exprs)} AS {DATASET_STATE_TYPE}) AS initial",
        "sort_array(collect_list(event)) AS events",
    )


def replay(
    facts: DataFrame, events: DataFrame, held: DataFrame | None = None
) -> DataFrame:
    """Return one row per dataset and `event`, with its `outcome` and the state `before` and `after`.

    Each dataset also has a first row with no event, whose `after` is the initial state.
    `next_turn` is null in its last row. Claims of `held` jobs are evaluated but not applied.
    """
    state_history = scan_left("events", "initial", standing_after)
    step = struct_expr(
        event="get(events, i - 1)",
        before="get(history, i - 1)",
        after="standing",
        next_turn="get(events, i).turn",
        next_epoch=REQUEST_COUNT_TEMPLATE.format("get(events, i)"),
    )
    return (
        build_dataset_histories(facts, events, held)
        .selectExpr(*DATASET_KEY, "events", evaluate_once(history=state_history))
        .selectExpr(
            *DATASET_KEY, f"inline(transform(history, (standing, i) -> {step}))"
        )
        .selectExpr("*", f"{outcome_expr('before', 'event')} AS outcome")
    )


def resolve_release_requests(
    facts: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a queue's replay steps and the materialized outcome of each release request."""
    request_outcomes = materialize(
        judge_requests(build_dataset_histories(facts, events))
    )
    return (
        replay(facts, events, request_outcomes.where("outcome != 'completed'")),
        request_outcomes,
    )


def resolve_entries(
    keys: DataFrame, catalogs: Sequence[DataFrame], patches: DataFrame | None
) -> DataFrame:
    """Add the full `entry` referenced by each row's `key`, or null if the key is null.

    Entries are looked up in `catalogs` by `source` and in `patches` by `delivery_id`.
    """
    join_keys = [*DATASET_KEY, "source"]
    all_entries = union_by_name(
        *(
            catalog.selectExpr(*join_keys, f"{ENTRY_STRUCT} AS entry")
            for catalog in catalogs
        )
    )
    resolved = keys.selectExpr("*", "key.source", "key.patch_id").join(
        all_entries, join_keys, "left"
    )
    if patches is None:
        return resolved
    patch_entries = patches.selectExpr(
        *DATASET_KEY, "delivery_id AS patch_id", f"{ENTRY_STRUCT} AS wording"
    )
    return resolved.join(patch_entries, [*DATASET_KEY, "patch_id"], "left").selectExpr(
        "* EXCEPT (entry, wording)",
        evaluate_once(
            entry=f"IF(patch_id IS NULL, entry, {merge_entry('entry', 'wording')})"
        ),
    )
