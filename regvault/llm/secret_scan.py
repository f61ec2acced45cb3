"""Detect and redact credentials using SQL expressions that require no shuffle.

Three kinds of secret are detected by regex alone. The fourth, `random`, is any long token that a
`RandomnessModel` scores as much more likely to be a random string than an identifier.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.functions.sql import let, literal, struct_expr, scan_left
from regvault.llm.frames import temp_column_name
from regvault.llm.secret_model import RandomnessModel

SECRET_KINDS = ("assign", "access", "hex", "random")
MIN_LOG_RATIO = 12.0

_ASSIGNMENT_PATTERN = literal(
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = literal("AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = literal("[0-9a-f]{24,}")
_TOKEN_PATTERN = literal("[a-zA-Z0-9+/_-]{16,}")
_MIN_ASSIGNED_VALUE_LENGTH = 6


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each document's secret `spans`: `kind`, `start` and exclusive `end`, in code points.

    Spans are sorted by start, then in `SECRET_KINDS` order; spans of different kinds may overlap.
    An assignment's span covers its value, which must be at least six characters long. With
    `whole_assignments`, it starts at the keyword. Null or empty texts have no spans, and long texts
    are scanned in full, in linear time. Returns one row per input row, including duplicates and
    null ids; other columns are ignored.
    """
    kind = f"elt(span.rank + 1, {', '.join(map(literal, SECRET_KINDS))})"
    labelled_span = struct_expr(kind=kind, start="span.start", end="span.end")
    spans = _find_all_spans(model, min_log_ratio, whole_assignments)
    return documents.selectExpr(
        "doc_id", f"transform({spans}, span -> {labelled_span}) AS spans"
    )


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    marker: str = "[SECRET]",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Replace each span detected by `find_secrets` with `marker`, merging overlapping spans.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged. If an
    `n_chars` column exists, it is recomputed for redacted texts.
    """
    redacted = let(
        f"IF(size(spans) = 0, text, {_redact_spans(marker)})",
        spans=_find_all_spans(model, min_log_ratio),
    )
    temp_col = temp_column_name()
    updates = {"text": F.col(temp_col)}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.expr(
            f"IF({temp_col} <=> text, n_chars, length({temp_col}))"
        )
    return (
        documents.withColumn(temp_col, F.expr(redacted))
        .withColumns(updates)
        .drop(temp_col)
    )


def _find_all_spans(
    model: RandomnessModel, min_log_ratio: float, whole_assignments: bool = False
) -> str:
    value_length = f"length(regexp_extract(hit, {_ASSIGNMENT_PATTERN}, 2))"
    span_length = "length(hit)" if whole_assignments else value_length
    # Run each regex only where a cheaper check shows it can match: assignments require '=' or ':',
    # and access keys and hex strings only occur inside long tokens.
    assignments = f"IF(contains(whole, '=') OR contains(whole, ':'), {_extract_matches(_ASSIGNMENT_PATTERN)}, array())"
    spans_by_kind = [
        _match_spans(
            0,
            _ASSIGNMENT_PATTERN,
            assignments,
            f"{value_length} >= {_MIN_ASSIGNED_VALUE_LENGTH}",
            span_length,
        ),
        _match_spans(
            1,
            _ACCESS_KEY_PATTERN,
            _extract_matches(_ACCESS_KEY_PATTERN, "array_join(tokens, ' ')"),
        ),
        _match_spans(
            2, _HEX_PATTERN, _extract_matches(_HEX_PATTERN, "array_join(tokens, ' ')")
        ),
        _match_spans(
            3, _TOKEN_PATTERN, "tokens", f"{model.log_ratio('hit')} >= {min_log_ratio}"
        ),
    ]
    spans = f"sort_array({' || '.join(spans_by_kind)})"
    return let(
        spans, whole="coalesce(text, '')", tokens=_extract_matches(_TOKEN_PATTERN)
    )


def _extract_matches(pattern: str, text: str = "whole") -> str:
    return f"regexp_extract_all({text}, {pattern}, 0)"


def _match_spans(
    rank: int,
    pattern: str,
    matches: str,
    predicate: str = "true",
    suffix_length: str = "length(hit)",
) -> str:
    """Build SQL locating the last `suffix_length` characters of each match passing `predicate`."""
    # Spark does not return match offsets, so derive them from a running sum of match and gap lengths.
    strides = f"zip_with(split(whole, {pattern}), hits, (gap, hit) -> length(gap) + length(hit))"
    span = struct_expr(
        start=f"ends[i + 1] - {suffix_length}", rank=str(rank), end="ends[i + 1]"
    )
    spans = let(
        f"array_compact(transform(hits, (hit, i) -> IF(kept[i], {span}, NULL)))",
        strides=strides,
        ends=scan_left("strides", "0", lambda acc, stride: f"{acc} + {stride}"),
    )
    return let(
        f"IF(array_contains(kept, true), {spans}, array())",
        hits=matches,
        kept=f"transform(hits, hit -> {predicate})",
    )


def _redact_spans(marker: str) -> str:
    def slice_text(start: str, end: str) -> str:
        # Fixed-width UTF-32 can be sliced without a scan. Prepend a BOM to preserve any in the text.
        utf32_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(X'0000FEFF' || {utf32_slice}, 'UTF-32')"

    gap_and_marker = f"{slice_text('covered[i]', 'span.start')} || {literal(marker)}"
    segments = f"transform(spans, (span, i) -> IF(span.start < covered[i], '', {gap_and_marker}))"
    return let(
        f"array_join({segments}, '') || {slice_text('element_at(covered, -1)', 'length(text)')}",
        wide="encode(text, 'UTF-32')",
        covered=scan_left(
            "spans", "0", lambda max_end, span: f"greatest({max_end}, {span}.end)"
        ),
    )
