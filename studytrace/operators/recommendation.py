"""Recommend each student the unattempted questions with success probability closest to a target.

The probability is the logistic function of an inner product, so the bounding box of a set of
question vectors bounds all of their probabilities. Questions are recursively bisected into a k-d
tree: by Spark down to task-sized shards, and within each task down to leaves. Both levels use
branch and bound: searching the box with the lowest bound gives a distance threshold, and boxes that
cannot improve on it are pruned. The result matches brute-force scoring of every pair.
"""

import math
import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrace.functions.arrays import logistic, lists_to_matrix
from studytrace.functions.values import double_array
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.session import task_count
from studytrace.sources.scratch import materialize, workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Only shard bounding boxes are collected and sent to all tasks. Past this limit, shards get larger.
_MAX_SHARDS = 1 << 14
_LEAF_QUESTIONS = 64
_MIN_VISITS_PER_TASK = 500
_BOUNDS_PER_BATCH = 1 << 21
# Prune boxes that can at best tie with the threshold, up to floating-point error.
_TIE_TOLERANCE = 1e-12

_VISIT_SCHEMA = "user_id bigint, vector array<double>, shard bigint, to_beat double"
_CANDIDATE_SCHEMA = "user_id bigint, item_id string, chance double"


def recommend_items(
    students: DataFrame,
    questions: DataFrame,
    attempted: DataFrame,
    k: int = 10,
    wished: float = 0.7,
    shard_size: int = 1 << 16,
) -> DataFrame:
    """Return up to ``k`` rows per ``user_id``, with a 1-based ``rank``, ``item_id`` and ``chance``.

    ``students`` and ``questions`` must have one finite ``vector`` per id. ``attempted`` holds the
    id pairs to exclude, and ``wished`` is the target success probability. Each task searches at
    most ``shard_size`` questions for about as many students.
    """
    if k < 1 or not 0 <= wished <= 1:
        raise ValueError("k must be at least 1, and the wished chance from 0 to 1.")
    spark = students.sparkSession
    scales = _compute_dimension_scales(students)
    distance = F.abs(F.col("chance") - wished)
    with workspace(spark) as store:
        if not len(scales) or questions.isEmpty():
            candidates = spark.createDataFrame([], _CANDIDATE_SCHEMA)
        else:
            shards, boxes = _partition_into_shards(questions, scales, shard_size, store)
            exclusions = attempted.join(shards, "item_id").groupBy("user_id", "shard")
            exclusions = store(exclusions.agg(F.collect_set("slot").alias("tried")))

            def find_candidates(queries: DataFrame) -> DataFrame:
                visits = store(
                    queries.mapInArrow(
                        partial(_route_to_shards, boxes, wished), _VISIT_SCHEMA
                    )
                )
                search_fn = partial(_search_shard, scales, k, wished)
                return _search(
                    shards, visits, exclusions, search_fn, len(boxes.low), shard_size
                )

            students = students.select("user_id", "vector")
            candidates = store(find_candidates(students))
            if len(boxes.low) > 1:
                threshold = F.when(F.count("*") == k, F.max(distance)).alias("to_beat")
                thresholds = students.join(
                    candidates.groupBy("user_id").agg(threshold), "user_id", "left"
                )
                candidates = candidates.union(
                    find_candidates(thresholds.fillna(math.inf, ["to_beat"]))
                )
        rank = F.row_number().over(
            Window.partitionBy("user_id").orderBy(distance, "item_id")
        )
        ranked = candidates.select("user_id", rank.alias("rank"), "item_id", "chance")
        return materialize(ranked.filter(F.col("rank") <= k))


def group_recommendations(recommendations: DataFrame) -> DataFrame:
    """Collect rank-ordered ``next_items`` and ``chances`` for each student with recommendations."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", "item_id", "chance")))
    array_cols = ranked["item_id"].alias("next_items"), ranked["chance"].alias(
        "chances"
    )
    return recommendations.groupBy("user_id").agg(*array_cols)


class _BoundingBoxes(NamedTuple):
    """The lower and upper corners of axis-aligned bounding boxes, one box per row."""

    low: np.ndarray
    high: np.ndarray

    def least_distances(self, students: np.ndarray, wished: float) -> np.ndarray:
        """Return a lower bound on the distance to the target probability, per student and box.

        The bound is more negative the further the target lies inside the box's probability range.
        """
        center = students @ (self.high + self.low).T / 2
        radius = np.abs(students) @ (self.high - self.low).T / 2
        return np.maximum(
            logistic(center - radius) - wished, wished - logistic(center + radius)
        )

    def widest(self, scales: np.ndarray) -> np.ndarray:
        """Return, per box, the dimension that most widens a typical student's probability range."""
        return np.argmax((self.high - self.low) * scales, axis=1)


def _compute_dimension_scales(students: DataFrame) -> np.ndarray:
    scales = (
        students.select(F.posexplode("vector")).groupBy("pos").agg(F.avg(F.abs("col")))
    )
    return np.array([scale for _, scale in sorted(scales.collect())], np.float32)


def _partition_into_shards(
    questions: DataFrame,
    scales: np.ndarray,
    max_size: int,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, _BoundingBoxes]:
    """Return the questions with a ``shard`` and a surrogate key ``slot``, plus each shard's box."""
    id_cols = {
        "slot": F.monotonically_increasing_id(),
        "shard": F.lit(0).cast("bigint"),
    }
    shards = store(questions.select("item_id", "vector").withColumns(id_cols))
    components = [F.col("vector")[dim] for dim in range(len(scales))]
    corners = [F.array(*map(agg_fn, components)) for agg_fn in (F.min, F.max)]
    while True:
        summary = (
            shards.groupBy("shard")
            .agg(F.count("*"), *corners)
            .toArrow()
            .sort_by("shard")
        )
        _, counts, low, high = summary.columns
        boxes = _BoundingBoxes(lists_to_matrix(low), lists_to_matrix(high))
        if counts.to_numpy().max() <= max(max_size, 2) or len(summary) >= _MAX_SHARDS:
            return shards, boxes
        keyed = shards.withColumn(
            "along", F.get("vector", _lookup_by_shard(boxes.widest(scales)))
        )
        window_cols = {"place": Running(F.lit(1)), "n": Total(F.lit(1))}
        ordered = with_window_columns(
            keyed, ["shard"], ["along", "item_id"], **window_cols
        )
        child_shard = 2 * F.col("shard") + (2 * F.col("place") > F.col("n")).cast("int")
        shards = store(ordered.withColumn("shard", child_shard).select(shards.columns))


def _lookup_by_shard(values: np.ndarray) -> Column:
    return F.get(double_array(values), F.col("shard").cast("int")).cast("int")


def _route_to_shards(
    boxes: _BoundingBoxes, wished: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each student to the shard with the lowest distance bound.

    If a ``to_beat`` threshold is present, route to the other shards that may improve on it instead.
    """
    chunk_size = max(_BOUNDS_PER_BATCH // len(boxes.low), 1)
    for batch in batches:
        for chunk in (
            batch[i : i + chunk_size] for i in range(0, len(batch), chunk_size)
        ):
            bounds = boxes.least_distances(lists_to_matrix(chunk["vector"]), wished)
            visit_mask = np.arange(len(boxes.low)) == bounds.argmin(1)[:, None]
            thresholds = np.full(len(chunk), math.inf)
            if "to_beat" in chunk.schema.names:
                thresholds = chunk["to_beat"].to_numpy()
                visit_mask = ~visit_mask & (
                    np.maximum(bounds, 0) < thresholds[:, None] - _TIE_TOLERANCE
                )
            rows, shards = np.nonzero(visit_mask)
            visits = chunk.select(["user_id", "vector"]).take(rows)
            yield visits.append_column("shard", shards).append_column(
                "to_beat", thresholds[rows]
            )


def _search(
    shards: DataFrame,
    visits: DataFrame,
    exclusions: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    n_shards: int,
    max_visits: int,
) -> DataFrame:
    """Search each shard, replicating hot shards and salting their students to reduce skew."""
    n_visits = np.zeros(n_shards, np.int64)
    for shard, count in visits.groupBy("shard").count().collect():
        n_visits[shard] = count
    n_tasks = task_count(visits.sparkSession, int(n_visits.sum()), _MIN_VISITS_PER_TASK)
    n_salts = _lookup_by_shard(
        np.ceil(n_visits / np.clip(n_visits.sum() / n_tasks, 1, max_visits))
    )
    replicas = shards.withColumn(
        "lane", F.explode(F.when(n_salts > 0, F.sequence(F.lit(1), n_salts)))
    )
    queries = visits.join(exclusions, ["user_id", "shard"], "left")
    queries = queries.withColumn("lane", F.pmod(F.hash("user_id"), n_salts) + 1)
    cogrouped = replicas.groupBy("shard", "lane").cogroup(
        queries.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        lambda questions, students: search_fn(questions, students), _CANDIDATE_SCHEMA
    )


class _Tree(NamedTuple):
    """A k-d tree node over shard row indices. Internal nodes hold two children and their boxes."""

    members: np.ndarray
    halves: tuple["_Tree", ...] = ()
    boxes: _BoundingBoxes | None = None

    @classmethod
    def of(
        cls, indices: np.ndarray, vectors: np.ndarray, scales: np.ndarray
    ) -> "_Tree":
        if len(indices) <= _LEAF_QUESTIONS:
            return cls(indices)
        split_dim = np.argmax(np.ptp(vectors[indices], axis=0) * scales)
        parts = np.array_split(
            indices[np.argsort(vectors[indices, split_dim], kind="stable")], 2
        )
        corners = (
            np.array([agg(vectors[part], 0) for part in parts])
            for agg in (np.min, np.max)
        )
        children = tuple(cls.of(part, vectors, scales) for part in parts)
        return cls(
            np.concatenate([child.members for child in children]),
            children,
            _BoundingBoxes(*corners),
        )


class _TopKCandidates:
    """The running top-k questions for each student in a task.

    Questions are indexed in leaf order, so each leaf is a contiguous range.
    """

    def __init__(self, questions: pa.Table, students: pa.Table, k: int, wished: float):
        self.questions = lists_to_matrix(questions["vector"])
        self.students = lists_to_matrix(students["vector"])
        self.k, self.wished = k, wished
        self.distances = np.repeat(students["to_beat"].to_numpy()[:, None], k, axis=1)
        self.places = np.full((len(students), k), -1)
        self.first_leaf = np.full(len(students), -1)
        slots = questions["slot"].to_numpy()
        attempted = students["tried"].combine_chunks()
        slot_order = np.argsort(slots)
        positions = slot_order[
            np.searchsorted(slots[slot_order], attempted.flatten().to_numpy())
        ]
        order = np.argsort(positions)
        self.tried_places = positions[order]
        self.tried_by = attempted.value_parent_indices().to_numpy()[order]

    def seed(self, tree: _Tree, start: int, rows: np.ndarray) -> None:
        """Seed each student's top-k from the leaf reached by greedy descent."""
        if not tree.halves:
            self.first_leaf[rows] = start
            self._compare(start, start + len(tree.members), rows)
        elif len(rows):
            nearest = tree.boxes.least_distances(
                self.students[rows], self.wished
            ).argmin(1)
            for side, child in enumerate(tree.halves):
                self.seed(
                    child,
                    start + side * len(tree.halves[0].members),
                    rows[nearest == side],
                )

    def complete(self, tree: _Tree, start: int, rows: np.ndarray) -> None:
        """Search the remaining leaves, pruning subtrees that cannot improve a student's top-k."""
        if not tree.halves:
            self._compare(
                start, start + len(tree.members), rows[self.first_leaf[rows] != start]
            )
        elif len(rows):
            bounds = np.maximum(
                tree.boxes.least_distances(self.students[rows], self.wished), 0
            )
            for side, child in enumerate(tree.halves):
                active_rows = rows[
                    bounds[:, side] < self.distances[rows, -1] - _TIE_TOLERANCE
                ]
                self.complete(
                    child, start + side * len(tree.halves[0].members), active_rows
                )

    def _compare(self, start: int, end: int, rows: np.ndarray) -> None:
        if not len(rows):
            return
        probabilities = logistic(self.students[rows] @ self.questions[start:end].T)
        distances = np.abs(probabilities - self.wished)
        attempted = slice(*np.searchsorted(self.tried_places, [start, end]))
        local_rows = np.searchsorted(rows, self.tried_by[attempted]).clip(
            max=len(rows) - 1
        )
        is_match = rows[local_rows] == self.tried_by[attempted]
        distances[
            local_rows[is_match], self.tried_places[attempted][is_match] - start
        ] = math.inf
        # The sort is stable, so an attempted question never displaces an empty top-k entry.
        positions = np.broadcast_to(np.arange(start, end), distances.shape)
        distances = np.hstack([self.distances[rows], distances])
        top_k = np.argsort(distances, axis=1, kind="stable")[:, : self.k]
        self.places[rows] = np.take_along_axis(
            np.hstack([self.places[rows], positions]), top_k, 1
        )
        self.distances[rows] = np.take_along_axis(distances, top_k, 1)


def _search_shard(
    scales: np.ndarray, k: int, wished: float, questions: pa.Table, students: pa.Table
) -> pa.Table:
    rows = positions = np.zeros(0, np.int64)
    probabilities = np.zeros(0)
    if len(students):
        questions = questions.sort_by("item_id")
        tree = _Tree.of(
            np.arange(len(questions)), lists_to_matrix(questions["vector"]), scales
        )
        questions = questions.take(tree.members)
        student_rows = np.arange(len(students))
        top_k = _TopKCandidates(questions, students, min(k, len(questions)), wished)
        top_k.seed(tree, 0, student_rows)
        top_k.complete(tree, 0, student_rows)
        rows = np.nonzero(top_k.places >= 0)[0]
        positions = top_k.places[top_k.places >= 0]
        probabilities = logistic(
            (top_k.students[rows] * top_k.questions[positions]).sum(1)
        )
    ids = students["user_id"].take(rows), questions["item_id"].take(positions)
    return pa.table([*ids, probabilities], names=["user_id", "item_id", "chance"])
