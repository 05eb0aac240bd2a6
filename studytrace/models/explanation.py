"""Explain boosted tree predictions with exact Shapley values in log odds.

Given a subset of known features, a split on any other feature averages its branches, weighted by
training row count (Lundberg et al., "TreeSHAP", 2020). Each leaf contributes a product with one
factor per feature on its path. The Shapley values of a product are integrals of polynomials, which
Gaussian quadrature evaluates exactly. They depend only on which of the path's feature conditions a
row satisfies, so they are computed once per such pattern.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.arrays import matrix_to_lists, lists_to_matrix
from studytrace.functions.values import double_array
from studytrace.models import boosted

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Leaf(NamedTuple):
    """A leaf's log-odds contribution and the distinct ``features`` on its path.

    For each feature, ``admits`` is a mask of the bins that satisfy its splits, and ``shares`` is
    the fraction of training rows that follow those splits.
    """

    log_odds: float
    features: np.ndarray
    admits: np.ndarray
    shares: np.ndarray


def build_branch_table(
    spark: SparkSession, model: PipelineModel, model_path: str
) -> DataFrame:
    """Return one row per ``tree`` and ``node`` of a saved model; ``n_rows`` counts training rows.

    Split nodes route the ``left_bins`` of their ``feature`` to ``left`` and all other bins to
    ``right``. Leaf nodes hold their ``log_odds`` contribution instead.
    """
    nodes = spark.read.parquet(f"{model_path}/stages/*_{model.stages[-1].uid}/data")
    nodes = nodes.select("treeID", "nodeData.*")
    is_split = F.col("leftChild") >= 0
    split_columns = {
        "feature": F.get(F.lit(list(boosted.borders_of(model))), "split.featureIndex"),
        "left_bins": F.sort_array(
            F.col("split.leftCategoriesOrThreshold").cast("array<int>")
        ),
        "left": F.col("leftChild"),
        "right": F.col("rightChild"),
    }
    # Spark ML's trees predict half the log odds.
    weight = 2 * F.get(double_array(model.stages[-1].treeWeights), "treeID")
    return nodes.select(
        F.col("treeID").alias("tree"),
        F.col("id").alias("node"),
        F.col("rawCount").alias("n_rows"),
        *(F.when(is_split, value).alias(name) for name, value in split_columns.items()),
        F.when(~is_split, weight * F.col("prediction")).alias("log_odds"),
    )


def build_bin_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's bins as ``[lo, hi)`` ranges. Bin 0 is reserved for missing values."""
    rows = [
        {
            "feature": feature,
            "bin": bin_index,
            "lo": lo if bin_index > 1 else -math.inf,
            "hi": hi,
        }
        for feature, bin_edges in boosted.borders_of(model).items()
        for bin_index, (lo, hi) in enumerate(pairwise(bin_edges[1:]), 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def explain(df: DataFrame, model: PipelineModel, branches: DataFrame) -> DataFrame:
    """Add ``score``, ``base_value``, the names of the ``features`` and their ``contributions``.

    ``branches`` is the output of ``build_branch_table``. The base value is the mean log odds of the
    training rows; adding the contributions gives the score's log odds. No shuffle is required.
    """
    bin_edges = boosted.borders_of(model)
    leaves = list(
        _collect_leaves(branches, list(bin_edges), max(map(len, bin_edges.values())))
    )
    scored = boosted.predict(df, model)
    template = scored.drop("bins").withColumn(
        "contributions", F.lit(None).cast("array<double>")
    )
    explained = scored.mapInArrow(partial(_add_contributions, leaves), template.schema)
    base_value = math.fsum(leaf.log_odds * leaf.shares.prod() for leaf in leaves)
    return _select_output_columns(explained, df.columns, base_value, list(bin_edges))


def default_explanation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``explain`` fallback for empty training data: score 0.5 and zero contributions."""
    defaults = {"score": F.lit(0.5), "contributions": double_array([0] * len(features))}
    return _select_output_columns(
        df.withColumns(defaults), df.columns, 0.0, list(features)
    )


def importance(explained: DataFrame) -> DataFrame:
    """Rank features by ``mean_abs_contribution`` and report each one's ``share`` of the total."""
    contributions = explained.select(
        F.inline(F.arrays_zip("features", "contributions"))
    )
    means = contributions.groupBy("features").agg(
        F.avg(F.abs("contributions")).alias("mean")
    )
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("mean"), "features", "mean")))
    summary = means.agg(ranking.alias("ranking"), F.sum("mean").alias("total"))
    return summary.select("total", F.posexplode("ranking")).select(
        (F.col("pos") + 1).alias("rank"),
        F.col("col.features").alias("feature"),
        F.col("col.mean").alias("mean_abs_contribution"),
        F.try_divide("col.mean", "total").alias("share"),
    )


def compute_shapley_values(leaves: Sequence[Leaf], bins: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to each row from the binned feature matrix."""
    feature_bins = np.ascontiguousarray(bins.T)
    values = np.zeros(bins.T.shape)
    nodes, weights = leggauss(
        max((len(leaf.features) for leaf in leaves), default=0) // 2 + 1
    )
    for log_odds, features, bin_masks, fractions in leaves:
        bits = np.arange(len(features))
        row_patterns = np.zeros(len(bins), np.int64)
        for bit in bits:
            row_patterns += (bin_masks[bit] << bit)[feature_bins[features[bit]]]
        patterns = np.arange(min(2 ** len(features), len(bins) + 1))
        if len(patterns) > len(bins):
            patterns, row_patterns = np.unique(row_patterns, return_inverse=True)
        deltas = (patterns >> bits[:, None] & 1) - fractions[:, None]
        factors = fractions[:, None] + (nodes[:, None, None] + 1) / 2 * deltas
        integrals = np.tensordot(
            weights / 2, factors.prod(1, keepdims=True) / factors, 1
        )
        for feature, pattern_values in zip(features, log_odds * deltas * integrals):
            values[feature] += pattern_values[row_patterns]
    return values.T


def _collect_leaves(
    branches: DataFrame, features: list[str], n_bins: int
) -> Iterator[Leaf]:
    """Yield every leaf. Collecting to the driver is safe as hyperparameters bound model size."""
    nodes = {(row.tree, row.node): row for row in branches.collect()}
    stack = [(nodes[key], {}) for key in sorted(nodes) if key[1] == 0]
    while stack:
        node, path = stack.pop()
        if node.feature is None:
            masks, fractions = (
                np.array([entry[i] for entry in path.values()]) for i in (0, 1)
            )
            yield Leaf(
                node.log_odds,
                np.array(list(map(features.index, path))),
                masks,
                fractions,
            )
            continue
        path_mask, fraction = path.get(node.feature, (True, 1.0))
        left_mask = np.isin(np.arange(n_bins), node.left_bins)
        for child_id, masks in ((node.left, left_mask), (node.right, ~left_mask)):
            child = nodes[node.tree, child_id]
            entry = path_mask & masks, fraction * child.n_rows / node.n_rows
            stack.append((child, path | {node.feature: entry}))


def _add_contributions(
    leaves: Sequence[Leaf], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        values = matrix_to_lists(
            compute_shapley_values(leaves, lists_to_matrix(batch["bins"]))
        )
        yield batch.drop_columns("bins").append_column("contributions", values)


def _select_output_columns(
    df: DataFrame, input_columns: list[str], base: float, features: list[str]
) -> DataFrame:
    constants = F.lit(base).alias("base_value"), F.lit(features).alias("features")
    return df.select(*input_columns, "score", *constants, "contributions")
