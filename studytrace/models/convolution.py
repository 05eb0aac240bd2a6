"""LightGCN embeddings trained by backpropagation (He et al., "LightGCN", 2020).

Each student and question has a ``base`` embedding (layer 0). Each subsequent layer sums the
neighbours' previous-layer embeddings, normalised by the square root of the product of both degrees.
A node's final ``vector`` is the mean over all layers, and the inner product of a student vector and
a question vector is the log odds of a correct answer.

Propagation is linear and symmetric, so the backward pass is the same operation as the forward pass:
convolving the final embeddings' gradients gives the base embeddings' gradients. Both passes run
over the graph's ``tiles``, which are partitioned once and never reshuffled. All parameters are
stored in DataFrames.
"""

import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.arrays import logistic
from studytrace.functions.values import inner_product, all_not_null, sigmoid
from studytrace.operators.graph import SIDES, edge_counts
from studytrace.operators.tiles import Tiles, tiles_of
from studytrace.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

LAYERS = 3
PENALTY = 0.1
# Nodes with more edges than this are salted across several tasks to limit skew.
EDGES_PER_SALT_BUCKET = 200_000

_SHARPENING = 0.8
# Both endpoints of an edge correct the same error at once, so each takes just over half a step.
_INITIAL_STEP_SIZE = 0.6


@dataclass(frozen=True)
class Graph:
    """Graph convolution operations over partitioned edge ``tiles``.

    Methods take and return materialized node tables containing ``node``, ``lanes`` (its number of
    salt buckets) and vectors of dimension ``size``.
    """

    tiles: Tiles
    size: int
    layers: int

    @property
    def nodes(self) -> DataFrame:
        """The students and questions with their node IDs."""
        return self.tiles.nodes

    def store(self, nodes: DataFrame) -> DataFrame:
        """Materialize a DataFrame for the lifetime of the graph."""
        return self.tiles.store(nodes)

    def convolve(self, nodes: DataFrame, column: str, name: str) -> DataFrame:
        """Propagate ``column`` through the layers and add their mean as ``name``."""
        return self._polynomial(
            nodes, column, [1 / (self.layers + 1)] * (self.layers + 1), name
        )

    def sharpen(self, nodes: DataFrame, column: str, name: str) -> DataFrame:
        """Approximate the inverse of ``convolve`` using a single layer."""
        gain = self.layers + 1
        return self._polynomial(nodes, column, [gain, -gain * _SHARPENING], name)

    def with_loss(self, nodes: DataFrame, penalty: float) -> DataFrame:
        """Compute each node's ``vector`` and share of the L2-penalised log ``loss`` from ``base``.

        ``slope`` and ``curvature`` are the gradient and Hessian trace of the loss with respect to
        ``vector``.
        """
        nodes = self.store(
            self.convolve(nodes.select("node", "lanes", "base"), "base", "vector")
        )
        messages = self.tiles.exchange(
            nodes, "vector", _edge_loss_terms, "n_rows", "n_correct"
        )
        sums = messages.groupBy("node").agg(
            F.sum(F.col("sums")[self.size]).alias("loss"),
            F.array(*map(F.sum, self._entries("sums"))).alias("slope"),
            F.sum(F.col("sums")[self.size + 1]).alias("curvature"),
        )
        loss = F.col("loss") + penalty / 2 * inner_product("base", "base")
        return self.store(nodes.join(sums, "node").withColumn("loss", loss))

    def with_gradient(self, fitted: DataFrame, penalty: float) -> DataFrame:
        """Add the loss ``gradient`` with respect to ``base`` to the output of ``with_loss``."""
        backpropagated = self.convolve(fitted, "slope", "carried")
        gradient = F.zip_with(
            "carried", "base", lambda grad, base: grad + penalty * base
        )
        return self.store(
            backpropagated.withColumn("gradient", gradient).drop("carried")
        )

    def _polynomial(
        self, nodes: DataFrame, column: str, coefficients: Sequence[float], name: str
    ) -> DataFrame:
        """Add the sum of the layers, weighted by ``coefficients``, as ``name``.

        Horner's rule uses each intermediate result only once, so none needs to be materialized.
        """

        def scale(vector: str, factor: Column | float) -> Column:
            return F.array(*(x * factor for x in self._entries(vector))).alias(name)

        terms = [
            nodes.select("node", "lanes", scale(column, factor))
            for factor in coefficients
        ]
        result = terms.pop()
        total = F.array(*map(F.sum, self._entries(name)))
        for term in reversed(terms):
            messages = self.tiles.exchange(result, name, _next_layer, "norm").toDF(
                "node", name
            )
            combined = term.unionByName(messages, allowMissingColumns=True)
            result = combined.groupBy("node").agg(
                F.max("lanes").alias("lanes"), total.alias(name)
            )
        return nodes.join(result.drop("lanes"), "node")

    def _entries(self, vector: str) -> list[Column]:
        return [F.col(vector)[index] for index in range(self.size)]


@contextmanager
def graph_of(
    edges: DataFrame,
    size: int,
    layers: int = LAYERS,
    lane_edges: int = EDGES_PER_SALT_BUCKET,
) -> Iterator[Graph]:
    """Build a graph from ``edge_counts`` output, releasing its tables when the context exits."""
    if size < 1 or layers < 1:
        raise ValueError("size and layers must be at least 1.")
    with tiles_of(edges, lane_edges) as tiles:
        yield Graph(tiles, size, layers)


def fit(
    log: DataFrame,
    excluding: DataFrame | None = None,
    size: int = 4,
    layers: int = LAYERS,
    penalty: float = PENALTY,
    tolerance: float = 0.005,
    epochs: int = 30,
) -> DataFrame:
    """Train the model and return ``degree``, ``base_vector`` and ``vector`` for each node.

    Each epoch is one full-batch gradient step, with repeated answers given full weight. If a step
    increases the loss, it is rejected and the step size is halved. Training stops early once the
    relative improvement in loss falls below ``tolerance``.
    """
    with graph_of(edge_counts(log, excluding), size, layers) as graph:
        fitted = graph.with_loss(_initialise_embeddings(graph), penalty)
        loss, step_size, descent = _total_loss(fitted), _INITIAL_STEP_SIZE, None
        for _ in range(epochs if loss else 0):
            if descent is None:
                descent = _with_descent_direction(
                    graph, graph.with_gradient(fitted, penalty), penalty
                )
            candidate = graph.with_loss(_apply_step(descent, step_size), penalty)
            improvement = loss - _total_loss(candidate)
            logger.info(
                "A step of %s lowers the loss of %s by %s", step_size, loss, improvement
            )
            if improvement >= 0:
                fitted, loss, descent = candidate, loss - improvement, None
                if improvement < tolerance * loss:
                    break
            else:
                step_size /= 2
        embeddings = graph.nodes.join(fitted, "node").withColumnRenamed(
            "base", "base_vector"
        )
        return materialize(embeddings.select(*SIDES, "degree", "base_vector", "vector"))


def score(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``score``, defaulting to 0.5 if the student or question has no ``vector``."""
    joined = df
    for side in SIDES:
        vectors = nodes.filter(all_not_null(side)).select(
            side, F.col("vector").alias(f"{side}_vector")
        )
        joined = joined.join(vectors, side, "left")
    log_odds = F.zeroifnull(inner_product(*(f"{side}_vector" for side in SIDES)))
    return joined.select(*df.columns, sigmoid(log_odds).alias("score"))


def _next_layer(
    students: np.ndarray, questions: np.ndarray, norm: np.ndarray
) -> list[np.ndarray]:
    return [questions * norm, students * norm]


def _edge_loss_terms(
    students: np.ndarray,
    questions: np.ndarray,
    n_rows: np.ndarray,
    n_correct: np.ndarray,
) -> list[list[np.ndarray]]:
    """Return the gradient, half the edge loss and the curvature for each endpoint of each edge."""
    log_odds = (students * questions).sum(0)
    p = logistic(log_odds)
    softplus = np.maximum(log_odds, 0) + np.log1p(np.exp(-abs(log_odds)))
    loss = (n_rows * softplus - n_correct * log_odds) / 2
    error = n_rows * p - n_correct
    variance = n_rows * p * (1 - p)
    return [
        [*error * other, loss, variance * (other**2).sum(0)]
        for other in (questions, students)
    ]


def _initialise_embeddings(graph: Graph) -> DataFrame:
    """Initialise embeddings near a common point so their offsets model ability and easiness."""
    noise = (F.xxhash64(*SIDES, F.lit(index)) / 2.0**66 for index in range(graph.size))
    initial_vector = F.array(*(x + int(index == 0) for index, x in enumerate(noise)))
    targets = graph.nodes.select("node", "lanes", initial_vector.alias("wanted"))
    return graph.store(graph.sharpen(targets, "wanted", "base"))


def _with_descent_direction(
    graph: Graph, nodes: DataFrame, penalty: float
) -> DataFrame:
    """Precondition ``gradient`` so the update to ``base`` approximates a Newton step on ``vector``.

    Convolution smooths the gradient in the backward pass and the update in the forward pass, so
    ``sharpen`` is applied to both. This keeps the preconditioner symmetric positive definite, which
    guarantees that ``direction`` is a descent direction.
    """
    curvature = F.col("curvature") + penalty * (graph.layers + 1) ** 2
    newton_step = F.transform("sharp", lambda grad: -grad / curvature).alias("newton")
    steps = graph.sharpen(nodes, "gradient", "sharp").select(
        "node", "lanes", "base", newton_step
    )
    return graph.store(graph.sharpen(graph.store(steps), "newton", "direction"))


def _apply_step(descent: DataFrame, step: float) -> DataFrame:
    return descent.withColumn(
        "base", F.zip_with("base", "direction", lambda x, dx: x + step * dx)
    )


def _total_loss(fitted: DataFrame) -> float:
    return fitted.agg(F.zeroifnull(F.sum("loss"))).first()[0]
