"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations grows with the logarithm of a component's size rather
than with its diameter. Each edge points from a ``node`` to a smaller ``parent``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.skew import HotKeys
from daytally.sources.scratch import materialize, create_scratch_folder


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum node."""
    src_col, dst_col = pairs.columns
    scratch_folder = create_scratch_folder(pairs.sparkSession)
    edges = materialize(
        pairs.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
        .distinct(),
        scratch_folder,
    )
    while True:
        endpoints = edges.unpivot([], ["node", "parent"], "role", "at")
        endpoint_count, unconverged_count = _measure_convergence(endpoints)
        if not unconverged_count:
            break
        hot_keys = HotKeys.find(endpoints, "at", row_count=endpoint_count)
        previous_folder = scratch_folder
        scratch_folder = create_scratch_folder(pairs.sparkSession)
        edges = materialize(
            _small_star(_large_star(edges, hot_keys), hot_keys), scratch_folder
        )
        previous_folder.remove()
    roots = edges.select("parent").distinct()
    return edges.union(roots.select("parent", "parent")).toDF("node", "root")


def _with_min_parent(
    edges: DataFrame, hot_keys: HotKeys, of: str, spread_by: str
) -> DataFrame:
    """Add ``least``, the minimum parent of the endpoint in column ``of``; null if it has none."""
    min_parents = edges.groupBy(F.col("node").alias("at")).agg(
        F.min("parent").alias("least")
    )
    return hot_keys.join(
        edges.withColumn("at", F.col(of)), min_parents, spread_by, how="left"
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = _with_min_parent(edges, hot_keys, of="parent", spread_by="node")
    return joined.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_parent(edges, hot_keys, of="node", spread_by="parent")
    node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(node.alias("node"), F.col("least").alias("parent")).distinct()


def _measure_convergence(endpoints: DataFrame) -> tuple[int, int]:
    """Count the edge endpoints and the unconverged nodes (those with a parent and another edge).

    Once all nodes have converged, every component is a star centred on its minimum node.
    """
    nodes = endpoints.groupBy("at").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    is_unconverged = F.col("has_parent") & (F.col("degree") > 1)
    return tuple(
        nodes.agg(F.zeroifnull(F.sum("degree")), F.count_if(is_unconverged)).first()
    )
