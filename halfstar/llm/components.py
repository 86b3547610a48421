"""Connected components of a graph with 64-bit integer node IDs.

Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) until
each component is a star rooted at its minimum ID. Each step is a per-node min aggregation and a salted join, so no
task collects a node's adjacency list. Edges are contracted within each partition between iterations to converge faster.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least

from halfstar.llm.corpus import stored_steps
from halfstar.operators.lookup import Lookup, attach
from halfstar.sources.scratch import ScratchTable, materialise

EDGE_SCHEMA = "node bigint, other bigint"
MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges_df: DataFrame) -> Lookup:
    """Map each non-isolated ``node`` in ``edges_df`` (node, other) to ``root``, the minimum ID in its component."""
    with stored_steps(edges_df.sparkSession) as retained_tables:
        edge_table = _contract_edges(edges_df)
        while True:
            bidirectional_df = edge_table.frame.union(
                edge_table.frame.select("other", "node")
            )
            nodes_df = bidirectional_df.groupBy("node").agg(
                least(F.min("other"), col("node")).alias("root"),
                count("*").alias("degree"),
            )
            roots = Lookup.store(
                nodes_df,
                "node",
                inner_nodes=expr("count_if(root < node AND degree > 1)"),
            )
            if not roots.metrics["inner_nodes"]:
                retained_tables.append(roots.scratch)
                return roots

            larger_neighbours_df = attach(
                bidirectional_df.filter("other > node"), roots
            )
            large_star = materialise(
                larger_neighbours_df.selectExpr("other AS node", "root AS other")
            )
            min_neighbours = Lookup.store(
                large_star.frame.groupBy("node").agg(F.min("other").alias("root")),
                "node",
            )
            small_star_df = attach(large_star.frame, min_neighbours).selectExpr(
                "if(other = root, node, other)", "root"
            )
            stale_tables, edge_table = [
                edge_table,
                roots,
                large_star,
                min_neighbours,
            ], _contract_edges(small_star_df)
            for table in stale_tables:
                table.discard()


def spanning_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edge arrays of shape (2, n) to star graphs with the same connectivity."""
    buffer = [np.empty((2, 0), np.int64)]
    num_buffered = 0
    for batch in edge_batches:
        buffer.append(batch)
        num_buffered += batch.shape[1]
        if num_buffered > MAX_EDGES_IN_MEMORY:
            star_edges = _build_star_edges(np.hstack(buffer))
            if star_edges.shape[1] > MAX_EDGES_IN_MEMORY // 2:
                yield pa.record_batch(list(star_edges), names=["node", "other"])
                star_edges = star_edges[:, :0]
            buffer = [star_edges]
            num_buffered = star_edges.shape[1]
    yield pa.record_batch(
        list(_build_star_edges(np.hstack(buffer))), names=["node", "other"]
    )


def _contract_edges(edges_df: DataFrame) -> ScratchTable:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return spanning_edges(
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    return materialise(
        edges_df.toDF("node", "other")
        .distinct()
        .mapInArrow(contract_partition, EDGE_SCHEMA)
        .distinct()
    )


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the minimum node ID in its component within ``edges``."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return np.stack([nodes[is_leaf], nodes[root[is_leaf]]])
