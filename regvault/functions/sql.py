"""Helpers for composing Spark SQL expressions."""

from collections.abc import Callable, Iterable, Mapping

_SCAN_CHUNK_SIZE = 100


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether `value` is in `choices`. A null value yields false rather than null."""
    return f"({value} IS NOT NULL AND {value} IN ({', '.join(map(literal, choices))}))"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` fully matches `pattern`, without ignoring a trailing newline."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def struct_expr(**fields: str) -> str:
    """Build a `named_struct` expression from the given fields."""
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def let(body: str, **bindings: str) -> str:
    """Bind names to values in `body`, evaluating each value once however often it is referenced."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def scan_left(items: str, initial: str, step: Callable[[str, str], str]) -> str:
    """Fold `items` with `step(state, item)`, returning `initial` and every subsequent state.

    Appending to an array copies it, so states are accumulated in small chunks and then flattened.
    """
    chunk_size = _SCAN_CHUNK_SIZE
    chunk_states = f"""aggregate(
        slice({items}, run_start, {chunk_size}), slice(element_at(runs, -1), -1, 1),
        (states, item) -> states || transform(slice(states, -1, 1),
            state -> {step("state", "item")}),
        states -> slice(states, 2, {chunk_size}))"""
    return f"""flatten(aggregate(
        sequence(1, greatest(size({items}), 1), {chunk_size}), array(array({initial})),
        (runs, run_start) -> runs || array({chunk_states})))"""


def true_condition_names(conditions: Mapping[str, str]) -> str:
    """Return an array of the names whose condition is true, in input order."""
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({names}))"


def zero_if_null(*columns: str) -> list[str]:
    """Build select expressions that replace null counts with 0, e.g. after an outer join."""
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def evaluate_once(**columns: str) -> str:
    """Build a select expression that evaluates each of `columns` exactly once per row.

    Catalyst inlines a regular column's definition into every filter that references it, which
    repeats expensive parsing. Generator output is not inlined.
    """
    return f"inline(array({struct_expr(**columns)}))"
