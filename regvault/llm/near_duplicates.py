"""Group and deduplicate documents with identical or near-identical text.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold,
and each connected component is a class. Candidate pairs within a bucket are never materialized:

1. Exact duplicates collapse to one node. DartMinHash signature bands assign nodes to LSH buckets.
2. Each node is compared with the first node (the pivot) of each of its buckets. This connects a
   group of near duplicates of any size in linear time.
3. Buckets whose nodes are now connected are resolved. Unresolved oversized buckets that share nodes
   are merged, then split by the `crowds` module on the rare shingles that any match must share.
4. In the remaining buckets, each probe node is compared with its bucket. Nodes in a bucket's
   largest group do not need to be probes.

All comparisons are exact and run in tiles of bounded size, each of which emits no more edges than
it has nodes. Only step 4 can be quadratic, when a merged bucket's texts have no rare shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regvault.llm.arrays import (
    apply_text_udf,
    to_list_array,
    splitmix64,
    to_struct_array,
)
from regvault.llm.crowds import MEMBER_COST, split_skewed_buckets
from regvault.llm.darts import dart_signatures
from regvault.llm.frames import broadcast_if_small, temp_column_name
from regvault.llm.shingles import shingle_bags, weighted_jaccard_matrix
from regvault.operators.graphs import find_connected_components, label_components
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.rows import map_rows
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import join_on_derived_keys

# Composite key that distinguishes documents with null or duplicate ids. Non-null ids sort first.
_ROW_IDENTITY = """named_struct('lacks_id', doc_id IS NULL, 'doc_id', doc_id,
    'digest', unhex(sha2(coalesce(text, ''), 256)))"""
_SKETCH_TYPE = "struct<weight long, buckets array<long>>"
_LINKS_PER_TASK = 10_000


@dataclass(frozen=True)
class DuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts of similarity `s` share no bucket with probability `(1 - s ** band_size) ** n_bands`: by
    default 5 in 100,000 at the threshold, and 2 in 10 billion at 0.9. Each side of a tile holds
    about `tile_shingles` shingles. The tile size does not affect recall within a bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    tile_shingles: int = 400_000


def find_near_duplicate_classes(
    documents: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Assign each document a `class_id`: the smallest `doc_id` in its near-duplicate class.

    Case, punctuation and whitespace are ignored, and texts are never truncated. A text shorter than
    a shingle matches only the same words, and a text without words matches only identical text.
    Null text is treated as empty. Each input row produces one output row, including duplicates.
    Null ids are grouped like any other, but `class_id` is null only if the class has no non-null
    id. Other columns are ignored.
    """
    rows, nodes = _group_near_duplicates(documents, settings)
    classes = join_on_derived_keys(
        nodes, _select_group_representatives(nodes), ["group_id"]
    ).selectExpr("identity.digest", "keeper.doc_id AS class_id")
    return join_on_derived_keys(rows.select("identity.*"), classes, ["digest"]).select(
        "doc_id", "class_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_classes` class.

    Retained rows are not shuffled as long as the rows to drop are few enough to broadcast.
    """
    duplicates = materialize(
        _find_duplicates_to_drop(*_group_near_duplicates(documents, settings))
    )
    key_col = temp_column_name()
    keyed_docs = documents.withColumn(key_col, F.expr(_ROW_IDENTITY))

    def join_on_identity(keys: DataFrame, how: str) -> DataFrame:
        return keyed_docs.join(
            broadcast_if_small(keys.select("identity").toDF(key_col)), key_col, how
        )

    deduplicated = join_on_identity(duplicates, "left_anti")
    if not (repeated_representatives := duplicates.where("is_keeper")).isEmpty():
        deduplicated = deduplicated.union(
            join_on_identity(repeated_representatives, "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def _find_duplicates_to_drop(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each `identity` with rows to drop: all of them, or all but one if `is_keeper` is set."""
    representatives = _select_group_representatives(nodes).selectExpr(
        "keeper AS identity", "true AS is_keeper"
    )
    row_counts = aggregate_by(rows, ["identity"], "count(*) AS n").join(
        representatives, "identity", "left"
    )
    return row_counts.where("is_keeper IS NULL OR n > 1").drop("n")


def _select_group_representatives(nodes: DataFrame) -> DataFrame:
    return aggregate_by(nodes, ["group_id"], "min(identity) AS keeper")


def _group_near_duplicates(
    documents: DataFrame, settings: DuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the `identity` of each row, and the `identity` and `group_id` of each distinct text."""
    keyed_docs = documents.selectExpr(
        f"{_ROW_IDENTITY} AS identity", "coalesce(text, '') AS text"
    )
    sketch = apply_text_udf(
        partial(_compute_sketches, settings), _SKETCH_TYPE, n_bytes=2**20
    )
    rows = materialize(keyed_docs.select("identity", sketch.alias("sketch")))
    distinct_docs = aggregate_by(
        rows, ["identity.digest"], "min(identity) AS identity", "first(sketch) AS s"
    )
    # Node ids are arbitrary and nondeterministic, so materialize them before use.
    nodes = materialize(
        distinct_docs.selectExpr(
            "monotonically_increasing_id() AS node", "identity", "s.*"
        )
    )

    members = materialize(_find_candidate_buckets(nodes))
    candidate_nodes = materialize(
        nodes.join(members, "node", "left_semi").select("node", "identity")
    )
    candidate_docs = keyed_docs.join(broadcast_if_small(candidate_nodes), "identity")
    texts = materialize(candidate_docs.select("node", "text").dropDuplicates(["node"]))

    pivot_edges = materialize(
        _find_similar_pairs(_merge_buckets_by_pivot(members), texts, settings)
    )
    unresolved = materialize(
        _find_unresolved_buckets(_assign_group_ids(members, pivot_edges), settings)
    )
    remaining_edges = _find_similar_pairs(
        _rebalance_buckets(unresolved, texts, settings), texts, settings
    )
    return rows, _assign_group_ids(
        nodes.select("node", "identity"), union_by_name(pivot_edges, remaining_edges)
    )


def _compute_sketches(settings: DuplicateSettings, texts: pa.Array) -> pa.Array:
    bags = shingle_bags(texts.to_pylist(), settings.shingle_words)
    n_texts = len(texts)
    signatures = dart_signatures(bags, n_texts, settings.n_bands * settings.band_size)
    # Each dart belongs to one signature position, so a band's sum already encodes the band index.
    buckets = splitmix64(signatures.reshape(-1, settings.band_size).sum(axis=1)).view(
        np.int64
    )
    return to_struct_array(
        weight=np.bincount(bags.owner, bags.weights).astype(np.int64),
        buckets=to_list_array(
            np.arange(n_texts).repeat(settings.n_bands), buckets, n_texts
        ),
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with each bucket's smallest node id as `pivot`."""
    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    buckets = aggregate_by(
        members, ["bucket"], "min(node) AS pivot", "count(*) AS n"
    ).where("n > 1")
    candidates = join_on_derived_keys(members, buckets.drop("n"), ["bucket"])
    return join_on_derived_keys(candidates, nodes.select("node", "weight"), ["node"])


def _merge_buckets_by_pivot(members: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot, marking the pivot as the only probe."""
    merged = members.selectExpr("pivot AS bucket", "node", "weight").distinct()
    return merged.selectExpr("*", "node AS group_id", "node = bucket AS is_probe")


def _assign_group_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    components = find_connected_components(edges, [], _LINKS_PER_TASK).selectExpr(
        "unit_id AS node", "group_id"
    )
    labeled_nodes = join_on_derived_keys(
        nodes, materialize(components), ["node"], "left"
    )
    return labeled_nodes.withColumn("group_id", F.coalesce("group_id", "node"))


def _find_unresolved_buckets(
    members: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Find buckets whose non-pivot nodes span several groups. Mark all but the largest as probes."""
    members = members.where("node != pivot")
    group_costs = aggregate_by(
        members, ["bucket", "group_id"], f"sum({MEMBER_COST}) AS cost"
    )
    bucket_stats = aggregate_by(
        group_costs,
        ["bucket"],
        "max(struct(cost, group_id)).group_id AS largest",
        f"sum(cost) > {settings.tile_shingles} AS is_crowded",
        "count(*) AS n_groups",
    )
    unresolved = join_on_derived_keys(
        members, bucket_stats.where("n_groups > 1"), ["bucket"]
    )
    return unresolved.selectExpr(
        "* EXCEPT (largest, n_groups)", "group_id != largest AS is_probe"
    )


def _rebalance_buckets(
    members: DataFrame, texts: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Merge overlapping oversized buckets and split them again, leaving other buckets unchanged."""
    small_buckets = members.where("NOT is_crowded").drop("pivot", "is_crowded")
    if (skewed_buckets := members.where("is_crowded")).isEmpty():
        return small_buckets
    nodes = skewed_buckets.selectExpr(
        "node", "weight", "group_id AS own_group"
    ).distinct()
    merged_buckets = _assign_group_ids(
        nodes, skewed_buckets.selectExpr("node AS a", "pivot AS b")
    ).selectExpr("group_id AS crowd", "node", "own_group AS group_id", "weight")
    split_args = settings.threshold, settings.shingle_words, settings.tile_shingles
    return union_by_name(
        small_buckets,
        split_skewed_buckets(materialize(merged_buckets), texts, *split_args),
    )


def _find_similar_pairs(
    members: DataFrame, texts: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return edges (`a`, `b`) connecting each probe's group to matching groups in its bucket."""
    grid_shapes = aggregate_by(
        members,
        ["bucket"],
        f"ceil(sum(IF(is_probe, {MEMBER_COST}, 0)) / {settings.tile_shingles}) AS n_rows",
        f"ceil(sum({MEMBER_COST}) / {settings.tile_shingles}) AS n_columns",
    )
    grid_positions = join_on_derived_keys(
        members, grid_shapes.where("n_rows > 0"), ["bucket"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(node), n_rows) AS own_i",
        "pmod(xxhash64(node), n_columns) AS own_j",
    )
    column_tiles = "transform(sequence(0, n_rows - 1), i -> struct(i AS i, own_j AS j))"
    row_tiles = "transform(sequence(0, n_columns - 1), j -> struct(own_i AS i, j AS j))"
    extra_probe_tiles = (
        f"IF(is_probe, filter({row_tiles}, tile -> tile.j != own_j), array())"
    )
    replicated = join_on_derived_keys(grid_positions, texts, ["node"]).selectExpr(
        "*", f"inline({column_tiles} || {extra_probe_tiles})"
    )
    tiles = replicated.selectExpr(
        "struct(bucket, i, j) AS tile",
        "is_probe AND i = own_i AS is_left",
        "j = own_j AS is_right",
        "group_id",
        "text",
    )
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_rows(
        sorted_tiles, partial(_find_pairs_in_tiles, settings), "a long, b long"
    )


def _find_pairs_in_tiles(
    settings: DuplicateSettings, rows: Iterator[dict]
) -> Iterator[dict]:
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        texts, *columns = zip(
            *map(itemgetter("text", "is_left", "is_right", "group_id"), tile_rows)
        )
        is_left, is_right, group_ids = map(np.array, columns)
        bags = shingle_bags(list(texts), settings.shingle_words)
        left, right = np.nonzero(
            weighted_jaccard_matrix(bags, is_left, is_right) >= settings.threshold
        )
        nodes, root_indices = label_components(
            np.stack([group_ids[is_left][left], group_ids[is_right][right]])
        )
        pairs = zip(nodes[root_indices].tolist(), nodes.tolist())
        yield from ({"a": a, "b": b} for a, b in pairs if a != b)
