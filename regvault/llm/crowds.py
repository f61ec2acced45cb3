"""Split skewed buckets of similar texts into smaller ones while preserving connectivity.

Texts with weights `v` and `w` meet the threshold `t` if and only if they differ in at most
`(v + w) * (1 - t) / (1 + t)` shingles. That difference is unchanged when each text is represented
by its *marks*: its symmetric difference from the bucket's template, the set of shingles found in
most of the bucket's texts. A text's *excess* is its mark count minus its share of the allowed
difference. Two texts match if and only if their shared mark count is at least their mean excess:

- If the mean is not positive, both also match the centre, the text with the lowest excess.
- Otherwise they share one of their few rarest marks, as in prefix filtering (Xiao, Wang, Lin and
  Yu, "Efficient similarity joins for near duplicate detection", 2008).

One sub-bucket is therefore created for the centre and one for each rare mark. Sub-buckets that are
still large get their own template and are split again, as long as that reduces the comparison cost.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regvault.llm.arrays import apply_text_udf, to_list_array
from regvault.llm.shingles import expand_bags_to_sets, shingle_bags
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_on_derived_keys

# A node's cost within a tile: its shingles plus its row of the similarity matrix.
MEMBER_COST = "(weight + 500)"

_MEMBER_COLUMNS = ["bucket", "node", "group_id", "weight", "is_probe"]
# Accept a split only if it reduces the work to at most this fraction of the original.
_WORTH_SPLITTING = 0.75
# Slack added to the allowed difference so that rounding errors never exclude a pair.
_TOLERANCE = 1e-6


def split_skewed_buckets(
    skewed_buckets: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_cost: int,
) -> DataFrame:
    """Assign the nodes (`node`, `group_id`, `weight`) of each `crowd` to buckets by their `texts`.

    Comparing each `is_probe` member with the rest of its bucket connects the same groups as an
    all-pairs comparison within the `crowd`. A `crowd` that cannot be split remains a single bucket.
    """
    initial_members = skewed_buckets.selectExpr(
        "*", "crowd AS bucket", "true AS is_probe"
    )
    members = materialize(_plan_bucket_comparisons(initial_members, tile_cost))
    shingles_col = apply_text_udf(partial(_shingle_sets, shingle_words), "array<long>")
    oversized = join_on_derived_keys(members.where("is_large"), texts, ["node"])
    oversized = oversized.withColumn("marks", shingles_col).selectExpr(
        "* EXCEPT (text)", "0 AS n_own"
    )
    final_buckets = [members.where("NOT is_large")]
    while not members.where("is_large").isEmpty():
        diffs = materialize(_diff_against_templates(materialize(oversized)))
        sub_buckets = materialize(
            _plan_bucket_comparisons(
                materialize(_build_sub_buckets(diffs, threshold)), tile_cost
            )
        )
        work_budget = diffs.selectExpr(
            "bucket AS crowd", f"-{_WORTH_SPLITTING} * work AS work"
        )
        net_work = aggregate_by(
            union_by_name(sub_buckets, work_budget), ["crowd"], "sum(work) AS surplus"
        )
        rejected_splits = materialize(net_work.where("surplus > 0").select("crowd"))
        members = materialize(
            join_on_derived_keys(sub_buckets, rejected_splits, ["crowd"], "left_anti")
        )
        final_buckets.append(
            join_on_derived_keys(
                diffs, rejected_splits.toDF("bucket"), ["bucket"], "left_semi"
            )
        )
        final_buckets.append(members.where("NOT is_large"))
        marks = diffs.selectExpr("bucket AS crowd", "node", "marks", "n_own")
        oversized = join_on_derived_keys(
            members.where("is_large"), marks, ["crowd", "node"]
        )
    return union_by_name(
        *(buckets.select(_MEMBER_COLUMNS) for buckets in final_buckets)
    )


def _shingle_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    text_idx, shingles = expand_bags_to_sets(
        shingle_bags(texts.to_pylist(), shingle_words)
    )
    return to_list_array(text_idx, shingles.view(np.int64), len(texts))


def _plan_bucket_comparisons(members: DataFrame, tile_cost: int) -> DataFrame:
    """Keep buckets that can produce an edge, deduplicate them and estimate each member's `work`.

    Members outside the largest group are also a valid probe set, and are used when cheaper. A bucket
    `is_large` if its probes exceed one tile, because its work then grows superlinearly with size.
    """
    group_stats = aggregate_by(
        members,
        ["crowd", "bucket", "group_id"],
        f"sum({MEMBER_COST}) AS cost",
        f"sum(IF(is_probe, {MEMBER_COST}, 0)) AS probing",
        "bit_xor(xxhash64(node, is_probe)) AS roster",
    )
    bucket_stats = aggregate_by(
        group_stats,
        ["crowd", "bucket"],
        "IF(sum(cost) - max(cost) < sum(probing), max_by(group_id, cost), NULL) AS resting",
        f"ceil(least(sum(cost) - max(cost), sum(probing)) / {tile_cost}) AS n_rows",
        f"ceil(sum(cost) / {tile_cost}) AS n_columns",
        "bit_xor(roster) AS roster",
    )
    unique_buckets = aggregate_by(
        bucket_stats.where("n_rows > 0"),
        ["crowd", "roster"],
        "min(struct(bucket, resting, n_rows, n_columns)) AS plan",
    )
    planned = join_on_derived_keys(
        members, materialize(unique_buckets.select("plan.*")), ["bucket"]
    ).selectExpr(
        "* EXCEPT (is_probe, resting)",
        "coalesce(group_id != resting, is_probe) AS is_probe",
    )
    return planned.selectExpr(
        "* EXCEPT (n_rows, n_columns)",
        "n_rows > 1 AS is_large",
        f"double({MEMBER_COST}) * (n_rows + IF(is_probe, n_columns - 1, 0)) AS work",
    )


def _diff_against_templates(members: DataFrame) -> DataFrame:
    """Recompute each member's `marks` against its bucket's template, sorted rarest first.

    Marks unique to one group cannot match across groups, so they are only counted in `n_own`. Each
    mark keeps the low 56 bits of its hash, with its log frequency in the high bits as the sort key.
    """
    exploded_marks = members.selectExpr(
        "bucket", "node", "group_id", "explode(marks) AS mark"
    )
    mark_counts = aggregate_by(
        exploded_marks,
        ["bucket", "mark"],
        "count(*) AS n",
        "min(group_id) < max(group_id) AS is_shared",
    )
    bucket_sizes = aggregate_by(members, ["bucket"], "count(*) AS size")
    shared_marks = materialize(
        join_on_derived_keys(
            mark_counts.where("is_shared"), bucket_sizes, ["bucket"]
        ).selectExpr(
            "bucket",
            "mark",
            "2 * n > size AS is_usual",
            f"(floor(3 * log2(least(n, size - n) + 1)) << 56) | (mark & {2**56 - 1}) AS ranked",
        )
    )
    # A template is always shorter than twice the mean text length in its bucket.
    templates = aggregate_by(
        shared_marks.where("is_usual"), ["bucket"], "collect_list(ranked) AS usual"
    )
    shared_by_node = aggregate_by(
        join_on_derived_keys(exploded_marks, shared_marks, ["bucket", "mark"]),
        ["bucket", "node"],
        "collect_list(ranked) AS kept",
    )
    enriched = join_on_derived_keys(members, shared_by_node, ["bucket", "node"], "left")
    enriched = join_on_derived_keys(enriched, templates, ["bucket"], "left").selectExpr(
        "* EXCEPT (kept, usual)",
        "nvl(kept, array()) AS kept",
        "nvl(usual, array()) AS usual",
    )
    return enriched.selectExpr(
        *_MEMBER_COLUMNS,
        "work",
        "sort_array(array_except(kept, usual) || array_except(usual, kept)) AS marks",
        "n_own + size(marks) - size(kept) AS n_own",
    )


def _build_sub_buckets(diffs: DataFrame, t: float) -> DataFrame:
    """Build a sub-bucket for each centre and each rare mark.

    In a matching pair, the text with the lower excess is the probe, and the overlap must be at least
    its excess. For the other text, the overlap must be at least the mean of its own and the centre's
    excess, and at least its mark count minus the most it can differ from any matching text.
    """
    nodes = diffs.selectExpr(
        "bucket AS crowd",
        "node",
        "group_id",
        "weight",
        "marks",
        f"n_own + size(marks) - weight * {(1 - t) / (1 + t)}D - {_TOLERANCE}D AS excess",
        f"n_own + size(marks) - weight * {(1 - t) / t}D - {_TOLERANCE}D AS beyond_any",
    )
    centres = aggregate_by(nodes, ["crowd"], "min(struct(excess, node)) AS centre")
    nodes = join_on_derived_keys(nodes, centres, ["crowd"])
    member_cols = ["crowd", "node", "group_id", "weight"]
    centre_buckets = nodes.where("excess + centre.excess <= 0").selectExpr(
        *member_cols, "xxhash64(crowd) AS bucket", "node = centre.node AS is_probe"
    )
    min_overlap = "int(ceil(greatest(1, (excess + centre.excess) / 2, beyond_any)))"
    prefix = f"slice(marks, 1, greatest(size(marks) - {min_overlap} + 1, 0))"
    prefix_buckets = nodes.selectExpr(
        "*", f"posexplode({prefix}) AS (place, mark)"
    ).selectExpr(
        *member_cols,
        "xxhash64(crowd, mark) AS bucket",
        "size(marks) - place >= excess AS is_probe",
    )
    return union_by_name(centre_buckets, prefix_buckets)
