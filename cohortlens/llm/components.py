"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (long columns ``a`` and ``b``).

    Each pass joins every node to its least neighbour and then shrinks the
    graph to the nodes that were chosen, until no edge is left.  With labels in
    random order (hashes, say) a pass removes a fixed share of the nodes, so
    there are about as many passes as the logarithm of the largest component.
    Each pass is checkpointed.  Nodes of one component share their root.
    """
    checkpoint_root(edges.sparkSession)
    found = None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")) \
            .select("node", F.least("node", "least").alias("root")).checkpoint()
        found = step if found is None else found.join(
            step.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left") \
            .select("node", F.coalesce("next", "root").alias("root"))
        edges = edges.join(step.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a") \
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b") \
            .filter("ra <> rb") \
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")) \
            .distinct().checkpoint()
        if edges.isEmpty():
            return found
