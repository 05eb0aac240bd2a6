"""Connected components by randomised contraction.

In each iteration, every node is labelled with the lowest-ordered node among itself and its
neighbours, and the labels become the nodes of the next, smaller graph. With a random node order,
the node count falls by a constant factor, so even a long chain needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.sources.scratch import materialize, workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its component ``label``."""
    with workspace(edges_df.sparkSession) as checkpoint:
        edges = checkpoint(edges_df.toDF("a", "b").distinct())
        contractions = []
        while not contractions or not edges.isEmpty():
            node_labels = checkpoint(_assign_labels(edges, len(contractions)))
            edges = checkpoint(_contract_edges(edges, node_labels))
            contractions.append(node_labels)

        labels = contractions.pop()
        while contractions:
            outer_labels = labels.toDF("label", "outer_label")
            resolved = contractions.pop().join(outer_labels, "label", "left")
            labels = resolved.select(
                "node", F.coalesce("outer_label", "label").alias("label")
            )
            labels = checkpoint(labels) if contractions else labels
        return materialize(labels)


def _node_priority(node_col: str, iteration: int) -> Column:
    """Return the node's sort key: its id in the first two iterations, then a seeded hash.

    Each ordering is used for two iterations, because the hubs formed in the first sort lowest and
    therefore absorb their neighbours in the second.
    """
    return (
        F.col(node_col)
        if iteration < 2
        else F.xxhash64(node_col, F.lit(iteration // 2))
    )


def _assign_labels(edges: DataFrame, iteration: int) -> DataFrame:
    a_is_first = _node_priority("a", iteration) <= _node_priority("b", iteration)
    min_node = F.when(a_is_first, F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("label")
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", _node_priority("label", iteration)).alias("label")
    )


def _contract_edges(edges: DataFrame, node_labels: DataFrame) -> DataFrame:
    endpoint_cols = "label_a", "label_b"
    return (
        edges.join(node_labels.toDF("a", "label_a"), "a")
        .join(node_labels.toDF("b", "label_b"), "b")
        .filter(F.col("label_a") != F.col("label_b"))
        .select(
            F.least(*endpoint_cols).alias("a"), F.greatest(*endpoint_cols).alias("b")
        )
        .distinct()
    )
