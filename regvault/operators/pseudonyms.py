"""Replace identifiers with pseudonyms and generate pseudonyms for new identifiers.

Input lines come from `inspect_lines` with `ID_TYPE_COLUMNS` passed through. A mapping has
`id_type`, `identifier` and `pseudonym` columns and may contain duplicate rows. A vault mapping has
no duplicates, is bucketed, and also flags new pairs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from regvault.functions.keyed_hash import (
    INNER_PAD,
    OUTER_PAD,
    hmac_hex,
    leading_bits,
    padded_key,
)
from regvault.functions.sketches import distinct_sketch, merged_estimate
from regvault.operators.lines import filter_valid_lines
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_lookup, should_use_hash_join
from regvault.schemas import IDENTIFIER_KEY

ID_TYPE_COLUMNS = ["unit_id_type", "value_id_type"]
PSEUDONYM_BITS = 48
MAX_DRAW_ATTEMPTS = 64
MIN_HOT_KEY_USES = 1000
MIN_LINES_PER_PAIR = 3

_PSEUDONYM_KEY = ["id_type", "pseudonym"]
_SPLIT_LINE_KEY = ["line_digest", "halved_line_no"]


def identifier_uses(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row for each unit id and keyed value that needs a pseudonym in a valid line."""
    return (
        filter_valid_lines(lines)
        .where("unit_id_type IS NOT NULL OR value_id_type IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "stack(2, unit_id_type, unit_id, value_id_type, value) AS (id_type, identifier)",
        )
        .where("id_type IS NOT NULL")
    )


def get_distinct_identifiers(lines: DataFrame) -> DataFrame:
    """Return the distinct identifiers that need a pseudonym, with their counts in `n_uses`."""
    return aggregate_by(identifier_uses(lines), IDENTIFIER_KEY, "count(*) AS n_uses")


def find_unmapped_ids(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Find each delivery's identifiers that are missing from the mapping."""
    id_counts = aggregate_by(
        identifier_uses(lines, "delivery_id", "line_no"),
        ["delivery_id", *IDENTIFIER_KEY],
        "count(*) AS n_uses",
        "min(line_no) AS first_line_no",
    )
    return id_counts.join(mapping, IDENTIFIER_KEY, "left_anti").selectExpr(
        *id_counts.columns
    )


def get_hot_key_mappings(
    uses: DataFrame, mapping: DataFrame, n_buckets: int
) -> DataFrame:
    """Left-join the most frequent keys from `get_distinct_identifiers` to a vault mapping.

    At most `4 * n_buckets` hot keys are selected, so no key beyond that limit accounts for more
    than a quarter of an average bucket.
    """
    frequent_ids = uses.where(f"n_uses >= {MIN_HOT_KEY_USES}").orderBy(
        "n_uses", ascending=False
    )
    hot_keys = materialize(frequent_ids.limit(4 * n_buckets).select(*IDENTIFIER_KEY))
    if hot_keys.isEmpty():
        return mapping.limit(0)
    matched = mapping.join(hot_keys, IDENTIFIER_KEY, "left_semi")
    return materialize(hot_keys.join(matched, IDENTIFIER_KEY, "left"))


def pseudonymize(
    lines: DataFrame,
    mapping: DataFrame,
    column: str,
    id_type: str,
    hot_mapping: DataFrame | None = None,
) -> DataFrame:
    """Add `<column>_pseudonym`, which is null if `id_type` is null or the identifier is unmapped.

    Given a `hot_mapping` from `get_hot_key_mappings`, the bucketed vault mapping is joined without
    being shuffled, and `<column>_is_new` is also added. Adaptive execution cannot split a skewed
    bucket, so lines with hot keys are resolved first. They are then salted across all buckets,
    along with lines that need no pseudonym.
    """
    if hot_mapping is None:
        lookup = mapping.selectExpr(
            f"id_type AS {id_type}",
            f"identifier AS {column}",
            f"pseudonym AS {column}_pseudonym",
        )
        # Sorting is fastest with a high-cardinality leading key, so the id type goes second.
        joined = join_lookup(lines, lookup.distinct(), [column, id_type], "left")
        return joined.selectExpr(id_type, f"* EXCEPT ({id_type})")

    hot_lookup = hot_mapping.selectExpr(
        f"id_type AS {id_type}",
        f"identifier AS {column}",
        "struct(pseudonym, is_new) AS hot",
    )
    needs_lookup = f"hot IS NULL AND {id_type} IS NOT NULL"
    salted = join_lookup(lines, hot_lookup, [id_type, column], "left").selectExpr(
        "*",
        f"IF({needs_lookup}, {id_type}, NULL) AS id_type",
        f"IF({needs_lookup}, {column}, string(hash(delivery_id, line_no))) AS identifier",
    )
    return salted.join(mapping, IDENTIFIER_KEY, "left").selectExpr(
        *lines.columns,
        f"coalesce(hot.pseudonym, pseudonym) AS {column}_pseudonym",
        f"coalesce(hot.is_new, is_new, false) AS {column}_is_new",
    )


def pseudonymize_ids(
    lines: DataFrame, mapping: DataFrame, hot_mapping: DataFrame | None = None
) -> DataFrame:
    """Add `unit_id_pseudonym`."""
    return pseudonymize(lines, mapping, "unit_id", "unit_id_type", hot_mapping)


def pseudonymize_values(
    lines: DataFrame, mapping: DataFrame, hot_mapping: DataFrame | None = None
) -> DataFrame:
    """Add `value_pseudonym`."""
    return pseudonymize(lines, mapping, "value", "value_id_type", hot_mapping)


def hint_hash_join_if_smaller(
    mapping: DataFrame, n_pairs: int, n_lines: int, n_buckets: int | None = None
) -> DataFrame:
    """Hint a shuffle hash join on a small enough mapping, so `pseudonymize` need not sort the lines.

    A hash table entry takes more memory than a sorted line, so this only helps when lines far
    outnumber mapping rows.
    """
    if n_lines >= MIN_LINES_PER_PAIR * n_pairs and should_use_hash_join(
        mapping, n_pairs, n_buckets
    ):
        return mapping.hint("shuffle_hash")
    return mapping


def pseudonymize_ids_and_values(
    lines: DataFrame, mapping: DataFrame, hot_mapping: DataFrame | None = None
) -> DataFrame:
    """Pseudonymize both the ids and the values of valid deliveries, shuffling the lines once.

    `line_no`, `unit_id`, `value` and their id types are replaced by `unit_id_pseudonym`,
    `value_pseudonym`, `is_unmapped` and, with a vault, `n_new`. A line that needs both pseudonyms
    is split into two rows, one per pseudonym. Write the result, then pass it to both
    `get_unsplit_lines` and `rejoin_split_lines`.
    """
    needs_split = "unit_id_type IS NOT NULL AND value_id_type IS NOT NULL"
    passthrough_cols = lines.drop(
        "line_no", "unit_id", "value", *ID_TYPE_COLUMNS
    ).columns
    exploded = lines.selectExpr(
        "*",
        f"""explode(CASE WHEN {needs_split} THEN array(false, true)
            WHEN value_id_type IS NULL THEN array(false) ELSE array(true) END) AS is_value""",
    ).selectExpr(
        *passthrough_cols,
        "line_no",
        "is_value",
        "IF(is_value, value, unit_id) AS used",
        "IF(is_value, value_id_type, unit_id_type) AS used_type",
        # Line numbers may repeat, but (unit, start day) is unique within a valid delivery.
        f"IF({needs_split}, xxhash64(unit_id, value, start_day), NULL) AS line_digest",
        f"IF({needs_split}, coalesce(line_no, 0), NULL) AS halved_line_no",
    )
    return pseudonymize(exploded, mapping, "used", "used_type", hot_mapping).selectExpr(
        *passthrough_cols,
        *_SPLIT_LINE_KEY,
        "is_value",
        "IF(is_value, NULL, used_pseudonym) AS unit_id_pseudonym",
        "IF(is_value, used_pseudonym, NULL) AS value_pseudonym",
        "used_type IS NOT NULL AND used_pseudonym IS NULL AS is_unmapped",
        *([] if hot_mapping is None else ["int(used_is_new) AS n_new"]),
    )


def get_unsplit_lines(pseudonymized: DataFrame) -> DataFrame:
    """Return the lines that `pseudonymize_ids_and_values` did not split."""
    return pseudonymized.where("line_digest IS NULL").drop(*_SPLIT_LINE_KEY, "is_value")


def rejoin_split_lines(pseudonymized: DataFrame) -> DataFrame:
    """Join each line split by `pseudonymize_ids_and_values` back into a single row."""
    join_keys = [*_SPLIT_LINE_KEY, "delivery_id"]
    merge_exprs = {
        "value_pseudonym": "other_value_pseudonym",
        "is_unmapped": "is_unmapped OR other_is_unmapped",
    }
    if "n_new" in pseudonymized.columns:
        merge_exprs["n_new"] = "n_new + other_n_new"
    split_rows = pseudonymized.where("line_digest IS NOT NULL")
    value_rows = split_rows.where("is_value").selectExpr(
        *join_keys, *(f"{c} AS other_{c}" for c in merge_exprs)
    )
    joined = split_rows.where("NOT is_value").join(value_rows, join_keys)
    return joined.selectExpr(
        *(
            f"{merge_exprs.get(c, c)} AS {c}"
            for c in get_unsplit_lines(pseudonymized).columns
        )
    )


def find_pseudonym_collisions(mapping: DataFrame) -> DataFrame:
    """Find pseudonyms shared by multiple identifiers, without exposing those identifiers."""
    counts = aggregate_by(
        mapping, _PSEUDONYM_KEY, "count(DISTINCT identifier) AS n_identifiers"
    )
    return counts.where("n_identifiers > 1")


def estimate_demand(lines: DataFrame) -> DataFrame:
    """Count occurrences and estimate distinct identifiers per id type, by `store` and overall.

    The overall estimate merges the per-store sketches, so the lines are read once and no
    identifiers are shuffled.
    """
    by_store = aggregate_by(
        identifier_uses(lines, "store"),
        ["store", "id_type"],
        "count(*) AS n_uses",
        f"{distinct_sketch('identifier')} AS sketch",
    )
    return aggregate_by(
        by_store.selectExpr(
            "stack(2, 'store', store, 'all', '') AS (scope, member)", "* EXCEPT (store)"
        ),
        ["scope", "member AS store", "id_type"],
        "sum(n_uses) AS n_uses",
        f"{merged_estimate('sketch')} AS approx_identifiers",
    )


def generate_pseudonyms(
    identifiers: DataFrame,
    mapping: DataFrame,
    secrets: DataFrame,
    bits: int = PSEUDONYM_BITS,
) -> DataFrame:
    """Assign an unused pseudonym to each of `identifiers`, which must be distinct and unmapped.

    `secrets` has one binary `secret` per `id_type`. It is joined in as data to keep it out of
    query plans and logs. A pseudonym is a keyed hash of the identifier, truncated to `bits` bits,
    so collisions are expected among billions of identifiers. Existing assignments never change,
    an unused pseudonym goes to the smallest identifier that hashed to it, and the others retry.
    """
    return draw_pseudonyms(identifiers, lambda candidates: mapping, secrets, bits)


def draw_pseudonyms(
    identifiers: DataFrame,
    get_possible_collisions: Callable[[DataFrame], DataFrame],
    secrets: DataFrame,
    bits: int = PSEUDONYM_BITS,
) -> DataFrame:
    """Assign pseudonyms as in `generate_pseudonyms`, using a callback to prune the mapping.

    `get_possible_collisions` returns the mapping rows that the given candidates may collide with.
    """
    keys = secrets.where("length(secret) > 0").selectExpr(
        "id_type",
        f"{padded_key('secret', INNER_PAD)} AS inner_key",
        f"{padded_key('secret', OUTER_PAD)} AS outer_key",
    )
    pending, assigned = identifiers, []
    for attempt in range(MAX_DRAW_ATTEMPTS):
        candidates = materialize(_draw_candidates(pending, keys, attempt, bits))
        checked = materialize(
            _check_candidates(
                candidates,
                union_by_name(get_possible_collisions(candidates), *assigned),
            )
        )
        assigned.append(checked.where("is_granted").drop("is_granted"))
        pending = checked.where("NOT is_granted")
        if pending.isEmpty():
            return union_by_name(*assigned)
    raise RuntimeError(
        f"too few free {bits}-bit pseudonyms: collisions after {MAX_DRAW_ATTEMPTS} draws"
    )


def _draw_candidates(
    identifiers: DataFrame, keys: DataFrame, attempt: int, bits: int
) -> DataFrame:
    digest = hmac_hex(
        "inner_key", "outer_key", f"concat('{attempt}:', id_type, ':', identifier)"
    )
    pseudonym_expr = f"""coalesce({leading_bits(digest, bits)},
        raise_error(concat('no secret for id type ', id_type)))"""
    ids_with_keys = join_lookup(identifiers, keys, ["id_type"], "left")
    return ids_with_keys.selectExpr(
        "identifier", "id_type", f"{pseudonym_expr} AS pseudonym"
    )


def _check_candidates(candidates: DataFrame, mapping: DataFrame) -> DataFrame:
    collisions = aggregate_by(
        mapping.join(candidates, _PSEUDONYM_KEY, "left_semi"),
        _PSEUDONYM_KEY,
        "true AS is_taken",
    )
    is_first = (
        "row_number() OVER (PARTITION BY id_type, pseudonym ORDER BY identifier) = 1"
    )
    return candidates.join(collisions, _PSEUDONYM_KEY, "left").selectExpr(
        *candidates.columns, f"is_taken IS NULL AND {is_first} AS is_granted"
    )
