"""Estimate skill mastery with Bayesian knowledge tracing (Corbett and Anderson, 1994).

A student knows a skill initially with probability ``p_start``, otherwise learns it after each
answer with probability ``p_learn``, and never forgets it. ``p_slip`` is the probability of an
incorrect answer after learning, and ``p_guess`` that of a correct answer before learning.

Without forgetting, the only latent variable is the step at which the skill is learned. A history's
likelihood is a sum over those steps, and each term needs only cumulative counts of correct answers.
Histories can therefore be split into independently evaluated segments, which avoids task skew from
very long histories such as shared accounts.
"""

import logging
import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.functions.values import clip, all_not_null
from studytrace.operators.logs import TIME_ORDER, filter_labelled
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize, workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])
logger = logging.getLogger(__name__)

# Bounds and initial values for each model parameter.
BOUNDS = {
    "p_start": (0.001, 0.999),
    "p_learn": (0.001, 0.999),
    "p_slip": (0.001, 0.499),
    "p_guess": (0.001, 0.499),
}
_INITIAL_PARAMS = [0.5, 0.1, 0.2, 0.3]

_PERTURBATION = 0.01
# Expectation-maximisation (EM) converges slowly, so also try these multiples of its step.
_EXTRAPOLATION_FACTORS = (2, 4, 10)
_STEPS_PER_SEGMENT = 4096
_STEPS_PER_BATCH = 1 << 15
# Expected success and failure counts for each parameter.
_COUNT_COLUMNS = [
    f"{name}_{outcome}" for outcome in ("hits", "misses") for name in BOUNDS
]


def build_practice_segments(
    log: DataFrame, length: int = _STEPS_PER_SEGMENT
) -> DataFrame:
    """Split labelled answers per student and tag into time-ordered segments of up to ``length``."""
    keys = ["user_id", "tag"]
    answers = with_window_columns(
        filter_labelled(log, *keys).select(*keys, *TIME_ORDER, "correct"),
        keys,
        TIME_ORDER,
        n_seen=Running(F.lit(1)),
        n_right_seen=Running(F.col("correct")),
        n_rows=Total(F.lit(1)),
        n_right=Total(F.col("correct")),
    )
    n_before = (F.floor((F.col("n_seen") - 1) / length) * length).alias("n_before")
    correct_counts = F.sort_array(F.collect_list("n_right_seen")).alias("rights")
    return materialize(
        answers.groupBy(*keys, "n_rows", "n_right", n_before).agg(correct_counts)
    )


def fit(
    segments: DataFrame, tolerance: float = 5e-5, max_iterations: int = 500
) -> DataFrame:
    """Fit the four parameters for each ``tag`` to a local maximum of the likelihood.

    A tag has converged, and is excluded from later iterations, when perturbing any one parameter by
    0.01 improves the log-likelihood by at most ``tolerance * (100 + row count)``.
    """
    # Deduplicate identical single-segment histories. Multi-segment histories keep their user_id.
    user_id = F.when(F.size("rights") < F.col("n_rows"), F.col("user_id"))
    grouped = segments.withColumn("user_id", user_id).groupBy(segments.columns)
    initial = F.lit(_INITIAL_PARAMS)
    with workspace(segments.sparkSession) as store:
        patterns = store(grouped.agg(F.count("*").alias("copies")))
        needs_merge = not patterns.filter(all_not_null("user_id")).isEmpty()
        tags = patterns.groupBy("tag").agg(
            F.sum(F.size("rights") * F.col("copies")).alias("size")
        )
        tags, results = (
            store(tags.select("*", initial.alias("base"), initial.alias("target"))),
            [],
        )
        for _ in range(max_iterations):
            candidates = tags.select(
                "tag", "size", _candidate_params().alias("candidates")
            )
            tags = store(
                _run_em_step(candidates, patterns, store if needs_merge else None)
            )
            has_converged = F.col("gain") <= tolerance * (100 + F.col("size"))
            results.append(tags.filter(has_converged))
            tags = tags.filter(~has_converged)
            logger.info("Skills still to be fitted: %d", n_remaining := tags.count())
            if not n_remaining:
                params = (
                    F.col("tested")[index].alias(name)
                    for index, name in enumerate(BOUNDS)
                )
                return materialize(
                    reduce(DataFrame.union, results).select("tag", *params)
                )
    raise RuntimeError(f"The skills' fits did not converge in {max_iterations} passes.")


def mastery(segments: DataFrame, skills: DataFrame) -> DataFrame:
    """Estimate the probability of knowing the skill at the next attempt, per student and tag."""
    params = skills.select("tag", F.array(F.array(*BOUNDS)).alias("candidates"))
    candidates = segments.withColumn("copies", F.lit(1)).join(params, "tag")
    histories = _merge_segments(
        materialize(_evaluate_candidates(candidates)), materialize
    )
    p_unlearned = F.col("p_start_misses") - F.col("p_learn_hits")
    p_mastery = clip(1 - p_unlearned * (1 - F.col("p_learn")), 0.0, 1.0).alias(
        "mastery"
    )
    return histories.join(skills, "tag").select(
        "user_id", "tag", "n_rows", *BOUNDS, p_mastery
    )


def _clip_to_bounds(get_param: Callable[[int], Column]) -> Column:
    clipped = (
        clip(get_param(index), *bounds) for index, bounds in enumerate(BOUNDS.values())
    )
    return F.array(*clipped)


def _candidate_params() -> Column:
    """Return ``target``, its per-axis perturbations and extrapolations from ``base`` through it."""
    deltas = np.vstack(
        [np.zeros(4), _PERTURBATION * np.eye(4), -_PERTURBATION * np.eye(4)]
    ).tolist()
    steps = [[*delta, 1.0] for delta in deltas] + [
        [0.0] * 4 + [float(n)] for n in _EXTRAPOLATION_FACTORS
    ]
    base, target = F.col("base"), F.col("target")
    return F.transform(
        F.array(*map(F.lit, steps)),
        lambda step: _clip_to_bounds(
            lambda i: base[i] + step[4] * (target[i] - base[i]) + step[i]
        ),
    )


def _run_em_step(
    candidates: DataFrame,
    patterns: DataFrame,
    store: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Select each tag's best candidate as ``base`` and compute its M-step update as ``target``.

    ``tested`` is the first candidate, and ``gain`` is the largest log-likelihood improvement among
    its perturbations.
    """
    histories = _evaluate_candidates(patterns.join(candidates.drop("size"), "tag"))
    if store:
        segments = store(histories)
        merged = _merge_segments(segments.filter(all_not_null("user_id")), store)
        histories = segments.filter(F.isnull("user_id")).unionByName(merged)
    sums = (
        F.sum(F.col(name) * F.col("copies")).alias(name)
        for name in ("fit", *_COUNT_COLUMNS)
    )
    candidate = F.col("candidate")
    best = F.col("best")
    is_neighbour = candidate <= 2 * len(BOUNDS)
    gain = F.max(F.when(is_neighbour, F.col("fit"))) - F.max(
        F.when(candidate == 0, F.col("fit"))
    )
    tags = (
        histories.groupBy("tag", "candidate")
        .agg(*sums)
        .groupBy("tag")
        .agg(
            F.max(F.struct("fit", "candidate", *_COUNT_COLUMNS)).alias("best"),
            gain.alias("gain"),
        )
        .join(candidates, "tag")
        .withColumn("base", F.col("candidates")[best["candidate"]])
    )

    def m_step(index: int) -> Column:
        hits = best[_COUNT_COLUMNS[index]]
        misses = best[_COUNT_COLUMNS[len(BOUNDS) + index]]
        return F.coalesce(F.try_divide(hits, hits + misses), F.col("base")[index])

    tested = F.col("candidates")[0].alias("tested")
    return tags.select(
        "tag", "size", "base", _clip_to_bounds(m_step).alias("target"), "gain", tested
    )


def _evaluate_candidates(segments: DataFrame) -> DataFrame:
    """Compute the log-likelihood (``fit``) and expected counts per segment and ``candidate``."""
    keys = segments.select("tag", "user_id", "n_rows", "copies")
    stats_ddl = ", ".join(f"{name} double" for name in ("fit", *_COUNT_COLUMNS))
    return segments.mapInArrow(
        _e_step_batches, f"{keys.schema.toDDL()}, candidate int, {stats_ddl}"
    )


def _merge_segments(
    segments: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``_evaluate_candidates`` output into whole-history results using log-sum-exp."""
    keys = ["tag", "user_id", "n_rows", "copies", "candidate"]
    maxima = store(segments.groupBy(keys).agg(F.max("fit").alias("peak")))
    weight = F.exp(F.col("fit") - F.col("peak"))
    means = (
        (F.sum(weight * F.col(name)) / F.sum(weight)).alias(name)
        for name in _COUNT_COLUMNS
    )
    log_likelihood = (F.max("peak") + F.log(F.sum(weight))).alias("fit")
    return segments.join(maxima, keys).groupBy(keys).agg(log_likelihood, *means)


def _e_step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = (
            batch["rights"].value_lengths().to_numpy().cumsum() // _STEPS_PER_BATCH
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for segments in map(batch.slice, starts, sizes):
            yield _e_step(segments)


def _e_step(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Compute log-likelihoods and expected counts by marginalising over the learning step.

    The learning step is the number of answers given before the skill is known. The first segment of
    a history also includes step 0.
    """
    n_before = segments["n_before"].to_numpy()
    lengths = segments["rights"].value_lengths()
    lengths = lengths.to_numpy()
    is_first = n_before == 0
    correct = segments["rights"].flatten().to_numpy()
    correct = np.insert(correct, (lengths.cumsum() - lengths)[is_first], 0)
    segment_ids = np.repeat(np.arange(len(segments)), lengths + is_first)
    starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    learn_step = (
        np.arange(len(segment_ids)) + (n_before + ~is_first - starts)[segment_ids]
    )
    n_after = segments["n_rows"].to_numpy()[segment_ids] - learn_step
    correct_after = segments["n_right"].to_numpy()[segment_ids] - correct
    hits = [
        learn_step == 0,
        (learn_step > 0) & (n_after > 0),
        n_after - correct_after,
        correct,
    ]
    misses = [
        learn_step > 0,
        np.maximum(learn_step - 1, 0),
        correct_after,
        learn_step - correct,
    ]
    counts = np.array([*hits, *misses], float)

    params = segments["candidates"].flatten().flatten().to_numpy()
    params = params.reshape(len(segments), -1, len(BOUNDS))
    log_probs = np.log(np.concatenate([params, 1 - params], -1))
    log_terms = np.einsum("mck,km->mc", log_probs[segment_ids], counts)
    maxima = np.maximum.reduceat(log_terms, starts)
    weights = np.exp(log_terms - maxima[segment_ids])
    totals = np.add.reduceat(weights, starts)
    means = [
        np.add.reduceat(weights * count[:, None], starts) / totals for count in counts
    ]
    rows, candidates = np.indices(totals.shape, np.int32).reshape(2, -1)
    keys = {
        name: segments[name].take(rows)
        for name in ("tag", "user_id", "n_rows", "copies")
    }
    stats = zip(
        ("fit", *_COUNT_COLUMNS),
        map(np.ravel, (maxima + np.log(totals), *means)),
        strict=True,
    )
    return pa.record_batch({**keys, "candidate": candidates, **dict(stats)})
