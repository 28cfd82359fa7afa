"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the member of its neighbourhood with the smallest hash. This
removes a constant fraction of the nodes regardless of topology, so even a chain of length n takes
only O(log n) iterations, each on a smaller graph than the last. The first iteration ranks by node
id instead, which immediately resolves components whose nodes are all adjacent to the smallest one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.skew import LookupTable
from tallyloom.storage.scratch import Store, materialize, workspace

_SYMMETRIC_EDGES_SQL = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as two columns of node ids.

    Returns `node` and `component` for each node with an edge to another node. The component label
    is the id of one of its nodes and is deterministic across runs.
    """
    edges = (
        edge_list.toDF("node", "neighbour")
        .where("node != neighbour")
        .selectExpr(_SYMMETRIC_EDGES_SQL)
    )
    # Stored tables have accurate size statistics. A checkpoint keeps Spark's estimate, which each
    # join multiplies, so it grows to thousands of digits after a few iterations.
    with workspace(edge_list.sparkSession) as store:
        return materialize(_label_components(store(edges), store))


def _label_components(edges: DataFrame, store: Store) -> DataFrame:
    merges = [LookupTable(_choose_merge_targets(edges, seed=0), "node", store)]
    while not (edges := store(_contract_edges(edges, merges[-1]))).isEmpty():
        merges.append(
            LookupTable(_choose_merge_targets(edges, seed=len(merges)), "node", store)
        )

    # Propagate labels back from the smallest graph: each node inherits its merge target's label.
    labels = merges.pop()
    for merge in reversed(merges):
        merged = labels.attach(merge.rows.toDF("member", "node"))
        inherited = merged.selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
        labels = LookupTable(inherited, "node", store)
    return labels.rows


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranks = {
        col: f"xxhash64({seed}, {col})" if seed else "0"
        for col in ("node", "neighbour")
    }
    node, neighbour = (
        f"struct({rank} AS rank, {col} AS id)" for col, rank in ranks.items()
    )
    return edges.groupBy("node").agg(
        expr(f"min(least({node}, {neighbour})).id AS component")
    )


def _contract_edges(edges: DataFrame, targets: LookupTable) -> DataFrame:
    """Map both endpoints to their merge targets. Each pass maps one and reverses the edge."""
    for _ in range(2):
        edges = targets.attach(edges).selectExpr(
            "neighbour AS node", "component AS neighbour"
        )
    return edges.where("node != neighbour").distinct()
