"""Graph algorithms: transitive closure of dataset successors and connected components of units."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regvault.functions.versions import DATASET_KEY
from regvault.runtime.frames import aggregate_by, union_by_name
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import has_group_larger_than, join_lookup

LINKS_PER_TASK = 200_000


def compute_successor_chains(entries: DataFrame) -> DataFrame:
    """Return each entry's direct and transitive successors, with the minimum number of `hops`.

    Each iteration joins the longest known paths to all known paths, doubling the search depth.
    """
    path_key = [*DATASET_KEY, "successor"]
    direct_paths = entries.selectExpr(
        *DATASET_KEY,
        "1 AS hops",
        "explode(array_distinct(temporal_end.successors)) AS successor",
    )
    paths = materialize(direct_paths.where("successor != name"))
    depth = 1
    while not (frontier := paths.where(f"hops = {depth}")).isEmpty():
        suffixes = paths.selectExpr(
            "store", "name AS via", "successor", f"hops + {depth} AS hops"
        )
        extended_paths = frontier.selectExpr(*DATASET_KEY, "successor AS via").join(
            suffixes, ["store", "via"]
        )
        all_paths = union_by_name(paths, extended_paths.where("successor != name"))
        paths = materialize(aggregate_by(all_paths, path_key, "min(hops) AS hops"))
        depth = depth * 2

    states = entries.selectExpr(
        "store",
        "name AS successor",
        "IF(temporal_end IS NULL, 'active', 'ended') AS state",
    )
    return paths.join(states, ["store", "successor"], "left").selectExpr(
        *path_key, "hops", "coalesce(state, 'unknown') AS state"
    )


def find_connected_components(
    links: DataFrame, keys: Sequence[str], links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each link endpoint (`a`, `b`) with its component's minimum unit id and size.

    Each value of `keys` identifies a separate graph. While any graph has more than `links_per_task`
    links, all are contracted using joins, which shrinks them by a constant factor per iteration
    regardless of topology (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each remaining graph is then small enough to process in memory.
    """
    node_key = [*keys, "unit_id"]
    links = materialize(_to_undirected_edges(links, keys))
    contractions = []
    while has_group_larger_than(links, keys, links_per_task):
        representatives = materialize(
            _choose_representatives(links, keys, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            endpoint_lookup = representatives.selectExpr(
                *keys, f"unit_id AS {endpoint}", "leader"
            )
            links = join_lookup(links, endpoint_lookup, [*keys, endpoint]).selectExpr(
                f"* EXCEPT ({endpoint}, leader)", f"leader AS {endpoint}"
            )
        links = materialize(_to_undirected_edges(links.where("a != b"), keys))

    schema = links.selectExpr(
        *keys, "a AS unit_id", "a AS group_id", "a AS group_size"
    ).schema
    components = links.groupBy(*keys).applyInArrow(_find_components_in_memory, schema)
    if not contractions:
        return components

    for representatives in reversed(contractions):
        component_lookup = components.selectExpr(*keys, "unit_id AS leader", "group_id")
        components = join_lookup(
            representatives, component_lookup, [*keys, "leader"], "left"
        ).selectExpr(*node_key, "coalesce(group_id, leader) AS group_id")
    members = materialize(components)
    component_key = [*keys, "group_id"]
    component_stats = aggregate_by(
        members, component_key, "min(unit_id) AS least_unit", "count(*) AS group_size"
    )
    return join_lookup(members, component_stats, component_key).selectExpr(
        *node_key, "least_unit AS group_id", "group_size"
    )


def _to_undirected_edges(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    return links.selectExpr(*keys, "least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _choose_representatives(
    links: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Map each unit to the node with the lowest seeded hash among itself and its neighbours."""

    def hash_expr(column: str) -> str:
        return f"xxhash64({seed}, {column})"

    endpoints = links.selectExpr(
        *keys,
        f"IF({hash_expr('a')} < {hash_expr('b')}, a, b) AS ahead",
        "explode(array(a, b)) AS unit_id",
    )
    return aggregate_by(
        endpoints, [*keys, "unit_id"], f"min_by(ahead, {hash_expr('ahead')}) AS leader"
    )


def label_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of a 2 x N edge array and the index of each node's component root.

    Uses vectorized union-find: attach each edge's larger root to its smaller one and compress
    paths until both endpoints of every edge share a root, the smallest node in their component.
    """
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    return nodes, roots


def _find_components_in_memory(links: pa.Table) -> pa.Table:
    units, roots = label_components(
        np.stack([links["a"].to_numpy(), links["b"].to_numpy()])
    )
    graph_keys = links.drop_columns(["a", "b"]).take(
        np.zeros(len(units), dtype=np.int64)
    )
    columns = {
        "unit_id": units,
        "group_id": units[roots],
        "group_size": np.bincount(roots)[roots],
    }
    return pa.table(
        {name: graph_keys[name] for name in graph_keys.column_names} | columns
    )
