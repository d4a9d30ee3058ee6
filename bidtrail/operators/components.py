"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in path length, and no component has to be collected in a single task.
"""

import sys
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import salted_join
from bidtrail.sources.workspace import checkpoint, staged

# Pickle the combiner by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This is 500,000 edges at Spark's default Arrow batch size.
_BATCHES_PER_COMBINE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null columns of the same type. No row is returned for a root itself.
    """
    current_edges = edges.toDF("node", "root")
    # Stage each iteration as Parquet to get accurate size statistics. A checkpoint would inherit
    # the planner's estimate, which grows with every iteration until planning takes minutes.
    with ExitStack() as stack:
        while True:
            current_edges = stack.enter_context(
                staged(edges.sparkSession, _combine_links(current_edges))
            )
            if _has_converged(current_edges):
                return checkpoint(current_edges)
            current_edges = _small_star(_large_star(current_edges))


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the smallest node that the root points to, if any."""
    next_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, next_roots, ["root"], ["node"], "left", salts=2)
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    joined = salted_join(edges, _get_min_roots(edges), ["node"], ["root"], salts=2)
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one edge and no node is also a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()


def _combine_links(edges: DataFrame) -> DataFrame:
    """Reduce each bounded chunk of edges to equivalent star graphs with a map-side combine."""
    return edges.mapInArrow(_reduce_to_stars, edges.schema)


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_COMBINE)):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(edges["node"].chunks + edges["root"].chunks)
        node_ids = endpoints.unique().sort()
        endpoint_idx = (
            pc.index_in(endpoints, node_ids).to_numpy().reshape(2, len(edges))
        )
        # Union-find: attach larger roots to smaller ones and compress paths until all endpoint pairs share a root.
        parent = np.arange(len(node_ids))
        while ((roots := parent[endpoint_idx])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
        yield pa.record_batch(
            [node_ids.take(non_roots), node_ids.take(parent[non_roots])], edges.schema
        )
