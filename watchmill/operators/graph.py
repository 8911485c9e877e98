"""Connected components and shortest paths on an undirected graph given as an edge list (a, b).

Both algorithms are exact regardless of path length or node degree. A task never holds more than
`edges_per_task` edges, and every step is materialized in the shared scratch directory, so losing an
executor recomputes at most one step. Edges are read several times, so materialize them first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from watchmill.operators.frames import union_all
from watchmill.operators.skew import number_rows
from watchmill.sources import scratch

EDGES_PER_TASK = 1_000_000

_REACHED_SCHEMA = "node string, hops int, source string, found_in long"


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node in `edges` with its component ID, which is an arbitrary member node."""
    return _contract_graph(edges, edges_per_task).select(
        "node", col("roots")[0].alias("component")
    )


def _contract_graph(
    edges: DataFrame, edges_per_task: int, folder: str | None = None
) -> DataFrame:
    """Contract the graph and return each node's `roots`, ordered from the last level to the first.

    At each level, every task finds the components of its own edges and picks a root for each. Roots
    assigned to the same node are connected in the next, smaller graph. Picking roots by a new hash
    removes a constant fraction of the nodes per level even on a path graph, giving O(log n) levels
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Contracting whole
    batches reduces the number of levels further.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    with scratch.temp_workspace(edges.sparkSession, "components") as workspace:
        levels = []
        for level in count():
            ranked_edges = (
                _symmetrize_edges(edges)
                .hint("rebalance", "a")
                .withColumns(
                    {
                        f"{endpoint}_rank": xxhash64(lit(level), endpoint)
                        for endpoint in "ab"
                    }
                )
            )
            assignments = ranked_edges.mapInPandas(
                _make_partition_contractor(edges_per_task),
                f"node {node_type}, root {node_type}",
            )
            assignments = scratch.materialize(
                assignments, f"claims{level}", workspace.path
            )
            levels.append(assignments.groupBy("node").agg(F.min("root").alias("root")))
            # A node is assigned at most one root per batch of edges, which bounds the window size.
            edges = (
                assignments.select(
                    "root", F.min("root").over(Window.partitionBy("node"))
                )
                .toDF("a", "b")
                .where("a != b")
                .distinct()
            )
            edges = scratch.materialize(edges, f"edges{level}", workspace.path)
            if edges.isEmpty():
                break

        merged = levels.pop().select("node", array("root").alias("roots"))
        while levels:
            parent_level = scratch.materialize(
                merged, f"merged{len(levels)}", workspace.path
            )
            roots = coalesce(array_append("roots", col("root")), array("root"))
            merged = (
                levels.pop()
                .join(parent_level.withColumnRenamed("node", "root"), "root", "left")
                .select("node", roots.alias("roots"))
            )
        return scratch.materialize(merged, "components", folder)


def _make_partition_contractor(
    edges_per_task: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the `mapInPandas` function for one contraction level.

    It is a closure so that executors do not need this package installed.
    """

    def find_roots(edges: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([edges["a"], edges["b"]])
        rank_order = np.argsort(
            np.concatenate([edges["a_rank"], edges["b_rank"]]), kind="stable"
        )
        codes = np.empty(len(endpoints), dtype=np.int64)
        codes[rank_order], nodes = pd.factorize(endpoints[rank_order])
        a, b = np.split(codes, 2)
        parent = np.arange(len(nodes))
        while (unmerged := a != b).any():
            a, b = a[unmerged], b[unmerged]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            a, b = parent[a], parent[b]
        return pd.DataFrame({"node": nodes, "root": nodes[parent]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield find_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_roots(pd.concat(buffer))

    return contract_partition


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, hops, source) for each node reachable from the `node` values of `sources`.

    Ties go to the smallest source. Edges are sorted by their contraction roots, which keeps
    neighbours close together, and split into equal-sized blocks. Each iteration searches the blocks
    to convergence and propagates improved labels to other blocks containing the same nodes. A path
    therefore takes one iteration per block crossed rather than one per hop.
    """
    with scratch.temp_workspace(edges.sparkSession, "search") as workspace:
        step_ids = count()

        def materialize_step(df: DataFrame) -> DataFrame:
            return scratch.materialize(df, f"step{next(step_ids)}", workspace.path)

        node_roots = _contract_graph(edges, edges_per_task, workspace.path).toDF(
            "a", "roots"
        )
        numbered_edges = number_rows(edges.join(node_roots, "a"), ["roots", "a", "b"])
        blocks = materialize_step(
            numbered_edges.selectExpr(
                f"(position - 1) DIV {edges_per_task} AS block", *"ab"
            )
        )
        block_nodes = materialize_step(
            blocks.selectExpr("block", "explode(array(a, b)) AS node").distinct()
        )

        initial_labels = sources.selectExpr(
            "node", "0 AS hops", "node AS source", "-1L AS found_in"
        )
        best_labels = materialize_step(initial_labels.distinct())
        while True:
            seeds = materialize_step(
                best_labels.join(block_nodes, "node").where("found_in != block")
            )
            if seeds.isEmpty():
                return scratch.materialize(best_labels.drop("found_in"), "reached")
            active_blocks = blocks.join(
                seeds.select("block").distinct(), "block", "left_semi"
            )
            grouped = union_all([active_blocks, seeds]).groupBy("block")
            # Labels already propagated get a null found_in, so they win ties against new labels.
            propagated = best_labels.withColumn("found_in", lit(None))
            labels = union_all(
                [propagated, grouped.applyInPandas(_search_block(), _REACHED_SCHEMA)]
            )
            min_label = F.min(struct("hops", "source", "found_in")).alias("label")
            best_labels = materialize_step(
                labels.groupBy("node").agg(min_label).select("node", "label.*")
            )


def _search_block() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the `applyInPandas` function that searches one block's edges from its seeds.

    It is a closure for the same reason as in `_make_partition_contractor`.
    """

    def search(block: pd.DataFrame) -> pd.DataFrame:
        edges = block[block["node"].isna()]
        seeds = block[block["node"].notna()]
        codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        edge_order = np.argsort(codes, kind="stable")
        neighbours = np.roll(codes, len(edges))[edge_order]
        indptr = np.searchsorted(codes[edge_order], np.arange(len(nodes) + 1))

        # Encode (hops, source rank) as one integer, so the smallest label is the best.
        ranks, sources = pd.factorize(seeds["source"], sort=True)
        unreached = np.iinfo(np.int64).max
        hop_cost = len(sources)
        labels = np.full(len(nodes), unreached)
        frontier = pd.Index(nodes).get_indexer(seeds["node"])
        labels[frontier] = seeds["hops"].to_numpy(np.int64) * hop_cost + ranks
        while len(frontier):
            degrees = indptr[frontier + 1] - indptr[frontier]
            offsets = np.repeat(indptr[frontier + 1] - np.cumsum(degrees), degrees)
            targets = neighbours[offsets + np.arange(len(offsets))]
            candidate_labels = np.repeat(labels[frontier] + hop_cost, degrees)
            frontier = np.unique(targets[candidate_labels < labels[targets]])
            np.minimum.at(labels, targets, candidate_labels)

        reached = labels < unreached
        hops, ranks = np.divmod(labels[reached], hop_cost)
        result = pd.DataFrame(
            {"node": nodes[reached], "hops": hops, "source": sources[ranks]}
        )
        return result.assign(found_in=block["block"].iloc[0])

    return search
