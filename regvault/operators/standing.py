"""The dataset lifecycle state machine: a dataset's state and the transition for each job type.

The rules are SQL expressions over two structs:

`standing`  the dataset's state: its released status, staged change, entries and draft file, and
            the sequence number (`turn`) of the job that last set its draft entry
`event`     a job targeting the dataset, or a release request's claim on its pending change

Entries are referenced by key rather than embedded. An entry key holds the entry's location
(`source` is 'release', 'draft' or a delivery id), the patch to apply, and its semantics.
"""

from regvault.functions.sql import literal, struct_expr
from regvault.functions.versions import has_data_file
from regvault.operators.releases import released_status

ENTRY_KEY_TYPE = (
    "struct<source string, patch_id bigint, meaning string, unit_type string>"
)
CHANGE = "struct<pos int, description string, operation string, release_status string>"
DRAFT_FILE_TYPE = "struct<path string, delivery_id bigint>"

DATASET_STATE_FIELDS = {
    "released_status": "string",
    "change": CHANGE,
    "current_entry": ENTRY_KEY_TYPE,
    "draft_entry": ENTRY_KEY_TYPE,
    "draft_file": DRAFT_FILE_TYPE,
    "drafted_at": "bigint",
}
DATASET_STATE_TYPE = f"struct<{', '.join(f'{name} {data_type}' for name, data_type in DATASET_STATE_FIELDS.items())}>"

CLAIM_OPERATION = "RELEASE_CLAIM"


def status_expr(standing: str) -> str:
    """Return SQL for the staged change's status, falling back to the released status."""
    return f"coalesce({standing}.change.release_status, {standing}.released_status)"


def is_pending(standing: str) -> str:
    """Return a predicate for whether the dataset has a change the next release would publish."""
    return f"coalesce({standing}.change.release_status != 'DRAFT', false)"


def is_incomplete(standing: str) -> str:
    """Return a predicate for whether the staged change lacks a required draft entry or file.

    An incomplete change blocks every release of its store.
    """
    operation = f"{standing}.change.operation"
    return f"""coalesce({operation} != 'REMOVE' AND {standing}.draft_entry IS NULL
        OR {is_pending(standing)} AND {has_data_file(operation)} AND {standing}.draft_file IS NULL,
        false)"""


def matches_approved_change(standing: str, claim: str) -> str:
    """Return a predicate for whether the staged change matches what a release request approved."""
    fields_match = " AND ".join(
        f"{standing}.change.{field} = {claim}.change.{field}"
        for field in ("description", "operation", "release_status")
    )
    return f"coalesce({fields_match}, false)"


def is_status_allowed(operation: str, status: str) -> str:
    """Return a predicate requiring PENDING_DELETE if and only if the operation is REMOVE."""
    return f"(({operation} = 'REMOVE') = ({status} = 'PENDING_DELETE'))"


def is_successful(outcome: str) -> str:
    """Return a predicate for whether a job with this outcome counts as completed."""
    return f"({outcome} IN ('completed', 'unchanged'))"


def outcome_expr(standing: str, event: str) -> str:
    """Return SQL for the event's outcome: 'completed', 'unchanged' or the first rejection reason."""
    change = f"{standing}.change"
    requested_change = f"{event}.change"
    current_entry = f"{standing}.current_entry"
    is_released = f"{status_expr(standing)} <=> 'RELEASED'"
    is_removal = f"({change}.operation = 'REMOVE')"
    outcome_rules = {
        ("ADD",): {"wrong_status": f"{status_expr(standing)} != 'DELETED'"},
        ("CHANGE",): {"wrong_status": f"NOT {is_released}"},
        ("PATCH_METADATA",): {
            "wrong_status": f"NOT {is_released} OR {current_entry} IS NULL",
            "illegal_change": f"""{current_entry}.meaning != {event}.entry.meaning
                OR {current_entry}.unit_type != {event}.entry.unit_type""",
        },
        ("REMOVE",): {"unchanged": is_removal, "wrong_status": f"NOT {is_released}"},
        ("SET_STATUS",): {
            "not_staged": f"{change} IS NULL",
            "unchanged": f"{change}.release_status = {requested_change}.release_status",
            "illegal": "NOT "
            + is_status_allowed(
                f"{change}.operation", f"{requested_change}.release_status"
            ),
        },
        ("DELETE_DRAFT", "ROLLBACK_REMOVE"): {
            "not_staged": f"{change} IS NULL",
            "wrong_operation": f"{is_removal} != ({event}.operation = 'ROLLBACK_REMOVE')",
            "no_released_entry": f"{change}.operation != 'ADD' AND {current_entry} IS NULL",
        },
        (CLAIM_OPERATION,): {
            "not_as_approved": f"NOT {matches_approved_change(standing, event)}"
        },
    }

    def build_case_expr(conditions: dict[str, str]) -> str:
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{outcome}'"
            for outcome, condition in conditions.items()
        )
        return f"CASE {when_clauses} END"

    outcome_exprs = {
        operations: build_case_expr(conditions)
        for operations, conditions in outcome_rules.items()
    }
    return f"coalesce({event}.refusal, CASE {_build_when_clauses(event, outcome_exprs)} END, 'completed')"


def standing_after(standing: str, event: str) -> str:
    """Return SQL for the dataset's state after the event. Rejected or held events are no-ops.

    A claim on an incomplete change is also a no-op, since its request will always be rejected.
    """
    change = f"{standing}.change"
    current_entry = f"{standing}.current_entry"
    remaining_file = (
        f"IF({has_data_file(f'{change}.operation')}, NULL, {standing}.draft_file)"
    )
    transitions = {
        ("ADD", "CHANGE"): {
            "change": f"{event}.change",
            "draft_entry": f"{event}.entry",
            "draft_file": f"{event}.file",
        },
        ("PATCH_METADATA",): {
            "change": f"{event}.change",
            "draft_entry": f"""struct({current_entry}.source, bigint({event}.entry.source),
                {current_entry}.meaning, {current_entry}.unit_type)""",
        },
        ("REMOVE",): {
            "change": f"coalesce({change}, {event}.change)",
            "draft_entry": "NULL",
        },
        ("SET_STATUS",): {
            "change": f"""struct({change}.pos, {change}.description, {change}.operation,
                {event}.change.release_status)"""
        },
        ("DELETE_DRAFT", "ROLLBACK_REMOVE"): {
            "change": "NULL",
            "draft_entry": f"IF({change}.operation = 'ADD', NULL, {current_entry})",
            "draft_file": remaining_file,
        },
        (CLAIM_OPERATION,): {
            "released_status": released_status(f"{change}.operation"),
            "change": "NULL",
            "current_entry": f"IF({change}.operation = 'REMOVE', NULL, {standing}.draft_entry)",
            "draft_file": remaining_file,
        },
    }

    def build_state_expr(updates: dict[str, str]) -> str:
        field_exprs = {
            name: updates.get(name, f"{standing}.{name}")
            for name in DATASET_STATE_FIELDS
        }
        if "draft_entry" in updates:
            field_exprs["drafted_at"] = f"{event}.turn"
        return f"CAST({struct_expr(**field_exprs)} AS {DATASET_STATE_TYPE})"

    when_clauses = _build_when_clauses(
        event,
        {
            operations: build_state_expr(updates)
            for operations, updates in transitions.items()
        },
    )
    has_no_effect = f"""{event}.is_held OR NOT {is_successful(outcome_expr(standing, event))}
        OR {event}.operation = '{CLAIM_OPERATION}' AND {is_incomplete(standing)}"""
    return (
        f"CASE WHEN {has_no_effect} THEN {standing} {when_clauses} ELSE {standing} END"
    )


def _build_when_clauses(
    event: str, exprs_by_operations: dict[tuple[str, ...], str]
) -> str:
    return " ".join(
        f"WHEN {event}.operation IN ({', '.join(map(literal, operations))}) THEN {result}"
        for operations, result in exprs_by_operations.items()
    )
