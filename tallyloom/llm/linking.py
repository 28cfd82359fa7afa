"""Group bucketed similarity candidates into connected components without materializing pairs.

Exact duplicates are first merged into one *node* with a `fingerprint` and a number of `copies`.
Each node belongs to a few `buckets`. Large buckets are split into *blocks*, and a task compares one
*tile*: a block paired with itself or another block. It emits each node's link count and one edge to
the smallest node reachable within the tile, so its output is no larger than its input.
"""

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyloom.llm.tasks import prepare_workers
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import skew_aware_join
from tallyloom.session import shuffle_partitions
from tallyloom.storage.scratch import Store

# Takes a tile and the row indices of its two blocks, and returns a boolean matrix of linked pairs.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]

_TILE_KEYS = ("bucket", "first_block", "second_block")
_LINKS_SCHEMA = "bucket long, node long, root long, n_links long"


def assign_blocks(
    members: DataFrame,
    load_sql: str,
    store: Store,
    resolved_sql: str = "false",
    by: str = "node",
) -> DataFrame:
    """Assign each member a `block`, dropping buckets that need no comparisons.

    A bucket has `n_blocks` blocks, of which the first `n_open` hold its unresolved members.

    Args:
        members: One row per `bucket` and node, from a materialized table.
        load_sql: SQL expression for the fraction of a block's capacity that a member uses.
        resolved_sql: SQL predicate for resolved members, which need no comparison with each other.
        by: The column used to hash-partition members into blocks.
    """
    n_unresolved_sql, n_resolved_sql = (
        f"int(ceil(sum(if({condition}, least({load_sql}, 1), 0))))"
        for condition in (f"NOT {resolved_sql}", resolved_sql)
    )
    block_counts = (
        members.groupBy("bucket")
        .agg(
            *map(
                expr,
                [
                    f"{n_unresolved_sql} AS n_open",
                    f"{n_resolved_sql} AS n_settled",
                    "count(*) AS n",
                ],
            )
        )
        .where("n > 1 AND n_open > 0")
        .selectExpr("bucket", "n_open", "n_open + n_settled AS n_blocks")
    )
    offset_sql = f"if({resolved_sql}, n_open, 0)"
    count_sql = f"if({resolved_sql}, n_blocks - n_open, n_open)"
    block = expr(f"{offset_sql} + pmod(hash({by}), {count_sql})")
    return skew_aware_join(members, store(block_counts), "bucket", "inner").withColumn(
        "block", block
    )


def build_diagonal_tiles(blocks: DataFrame) -> DataFrame:
    """Build the tiles that compare each block only with itself."""
    return blocks.withColumns(
        {"first_block": col("block"), "second_block": col("block")}
    )


def build_all_tiles(blocks: DataFrame) -> DataFrame:
    """Build tiles that cover each pair of members in a bucket once, unless both are resolved."""
    other_block = expr("explode(sequence(0, if(block < n_open, n_blocks, n_open) - 1))")
    return blocks.withColumn("partner", other_block).selectExpr(
        *blocks.columns,
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
    )


def apply_to_tiles(tiles: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `func` to each tile, passed as an Arrow table sorted by `node`."""
    prepare_workers(tiles.sparkSession)

    def sort_and_apply(tile: pa.Table) -> pa.Table:
        return func(tile.sort_by("node").combine_chunks())

    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions.
    repartitioned = tiles.repartition(
        shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
    )
    return repartitioned.groupBy(*_TILE_KEYS).applyInArrow(sort_and_apply, schema)


def link_tiles(tiles: DataFrame, compare: Comparison) -> DataFrame:
    """Return the `bucket`, component `root` and `n_links` of each linked node in each tile.

    Links are weighted by the neighbour's `copies` and counted only in the first shared bucket.
    """

    def summarize_tile(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        nodes = tile["node"].to_numpy()
        first_rows, second_rows = (
            np.flatnonzero(blocks == tile[key][0].as_py()) for key in _TILE_KEYS[1:]
        )
        adjacency = np.zeros((len(tile), len(tile)), bool)
        if len(first_rows) and len(second_rows):
            adjacency[np.ix_(first_rows, second_rows)] = compare(
                tile, first_rows, second_rows
            )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        summary = {
            "bucket": tile["bucket"],
            "node": nodes,
            "root": nodes[_find_component_roots(adjacency)],
            "n_links": (adjacency & ~_shares_earlier_bucket(tile))
            @ tile["copies"].to_numpy(),
        }
        return pa.table(summary).filter(adjacency.any(axis=1))

    return apply_to_tiles(tiles, summarize_tile, _LINKS_SCHEMA)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index reachable from each row of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    for row in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [row] if roots[row] == row else []
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots != row))
            roots[frontier] = row
    return roots


def _shares_earlier_bucket(tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs in a tile that also share a bucket with a smaller id."""
    current_bucket = tile["bucket"][0].as_py()
    rows_by_bucket = defaultdict(list)
    for row, buckets in enumerate(tile["buckets"].to_pylist()):
        for bucket in buckets:
            if bucket < current_bucket:
                rows_by_bucket[bucket].append(row)
    shares_bucket = np.zeros((len(tile), len(tile)), bool)
    for rows in rows_by_bucket.values():
        shares_bucket[np.ix_(rows, rows)] = True
    return shares_bucket


def label_groups(
    rows: DataFrame, nodes: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Add `component_id` (smallest `id` in the row's component) and `n_links` (direct link count).

    Args:
        rows: Materialized items with an `id` and `fingerprint`. Null fingerprints are never linked.
        nodes: One row per `fingerprint`, with its `node`, `copies` and smallest id (`first_id`).
        links: The materialized result of `link_tiles`.
    """
    components = connected_components(links.select("node", "root"))
    link_counts = links.groupBy("node").agg(expr("sum(n_links) AS n_links"))
    linked_nodes = store(
        nodes.join(components.join(link_counts, "node"), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
    )
    component_ids = linked_nodes.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    labels = skew_aware_join(linked_nodes, component_ids, "component", "inner").drop(
        "first_id", "component"
    )
    return skew_aware_join(rows, labels, "fingerprint", "left").selectExpr(
        *rows.columns,
        "coalesce(component_id, id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
