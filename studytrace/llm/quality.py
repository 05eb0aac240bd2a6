"""Quality classifier using a factorisation machine over hashed words, structure and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are inner products
of those vectors. The sum over all pairs equals half the difference between the squared sum and the
sum of squares, so scoring is linear in the number of features (Rendle, "Factorization Machines",
2010).
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.llm.samples import Sample, collect_labelled_sample
from studytrace.llm.texts import Tokens, map_texts, lists_to_tokens, tokenise_words

# Byte classes whose relative frequencies are included in the structure statistics.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_IN_CLASS = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.int64,
)
_N_STATISTICS = len(_BYTE_CLASSES) + 10
_MINIBATCH_DOCS = 64
_MIN_STEPS = 150
_LEARNING_RATE = 0.1
# Hashed features are numerous and mostly rare, so they get a larger L2 penalty than the statistics.
_HASHED_PENALTY = 3e-3
_STATISTIC_PENALTY = 1e-4


class QualityModel(NamedTuple):
    """A fitted factorisation machine.

    Row 0 of ``parameters`` holds the linear weights, and the other rows hold the latent factors.
    The features are, in order: a bias term, the structure statistics (standardised by ``centre``
    and ``spread``) and the hash buckets.
    """

    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


class _SparseMatrix(NamedTuple):
    """A sparse matrix in COO format, with one row per text and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[Column] = (),
    buckets: int = 1 << 16,
    rank: int = 8,
    epochs: int = 4,
    max_docs: int = 20_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of at most ``max_docs`` labelled documents and ``max_bytes`` of text.

    ``docs`` must have ``doc_id`` and ``text``, and ``labels`` must have ``doc_id`` and the 0/1
    ``label`` column. Each ``metadata`` expression is a categorical feature, with null as its own
    category. Other columns and null labels are ignored. With no training examples (e.g. empty
    input), the model scores every text 0.5.
    """
    sample = collect_labelled_sample(
        docs, labels, label, max_docs, max_bytes, [_hash_categories(metadata)]
    )
    return _fit(sample, buckets, rank, epochs, np.random.default_rng(seed))


def quality_score(
    model: QualityModel, text: Column | str = "text", metadata: Sequence[Column] = ()
) -> Column:
    """Predict the probability of label 1 from the full text and its metadata.

    ``metadata`` must match the expressions used in training. Scores are deterministic. Null is
    scored as empty text, which has no word features.
    """
    buckets = model.parameters.shape[1] - _N_STATISTICS - 1

    def score_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
        features = _assemble_features(
            *_extract_features(texts, categories, buckets), model.centre, model.spread
        )
        return pa.array(_predict(model.parameters, features)[0])

    return map_texts(lambda: score_batch, "double", text, _hash_categories(metadata))


def _hash_categories(metadata: Sequence[Column]) -> Column:
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    return F.array(*hashes).cast("array<bigint>")


def _extract_features(
    texts: pa.Array, categories: pa.Array, buckets: int
) -> tuple[np.ndarray, _SparseMatrix]:
    """Return the raw statistics and hashed features. Word features are L2-normalised per text."""
    words = tokenise_words(texts)
    flat_indices = words.rows * buckets + (words.hashes() % buckets).astype(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, buckets)
    term_frequencies = counts / np.bincount(words.rows)[rows]
    category_rows = np.repeat(
        np.arange(len(texts)), categories.value_lengths().to_numpy()
    )
    hashed_features = _SparseMatrix(
        np.concatenate([rows, category_rows]),
        np.concatenate([columns, categories.flatten().to_numpy() % buckets]),
        np.concatenate([np.sqrt(term_frequencies), np.full(len(category_rows), 0.5)]),
    )
    return (
        _compute_structure_statistics(
            texts, words, _SparseMatrix(rows, columns, term_frequencies)
        ),
        hashed_features,
    )


def _compute_structure_statistics(
    texts: pa.Array, words: Tokens, term_frequencies: _SparseMatrix
) -> np.ndarray:
    """Compute length, repetition and character class statistics for each text."""

    def sum_per_text(rows: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, values, minlength=len(texts))

    encoded = (np.frombuffer(text.as_buffer(), np.uint8) for text in texts)
    byte_counts = np.array([np.bincount(text, minlength=256) for text in encoded])
    n_bytes = np.maximum(byte_counts.sum(1), 1)
    byte_frequencies = byte_counts / n_bytes[:, None]
    lines = lists_to_tokens(pc.split_pattern(texts, "\n"))
    distinct_line_rows = np.unique(
        lines.codes.astype(np.int64) * len(texts) + lines.rows
    ) % len(texts)
    n_words = np.maximum(sum_per_text(words.rows), 1)
    n_lines = np.maximum(sum_per_text(lines.rows), 1)
    word_lengths = np.fromiter(map(len, words.vocabulary), np.int64)[words.codes]
    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    return np.column_stack(
        [
            np.sqrt(byte_counts @ _IN_CLASS / n_bytes[:, None]),
            -(byte_frequencies * np.log(np.maximum(byte_frequencies, 1e-12))).sum(1),
            np.log(n_words),
            1 / np.sqrt(n_words),
            np.log(n_bytes / n_words),
            np.log(n_words / n_lines),
            sum_per_text(distinct_line_rows) / n_lines,
            sum_per_text(term_frequencies.rows) / n_words,
            np.sqrt(sum_per_text(term_frequencies.rows, term_frequencies.values**2)),
            np.sqrt(sum_per_text(words.rows, is_consecutive_repeat) / n_words),
            sum_per_text(words.rows, (word_lengths >= 2) & (word_lengths <= 4))
            / n_words,
        ]
    )


def _assemble_features(
    statistics: np.ndarray,
    hashed_features: _SparseMatrix,
    centre: np.ndarray,
    spread: np.ndarray,
) -> _SparseMatrix:
    standardised = np.clip((statistics - centre) / spread, -4, 4) / 2
    dense = np.column_stack([np.ones(len(statistics)), standardised])
    rows, columns = np.indices(dense.shape).reshape(2, -1)
    return _SparseMatrix(
        np.concatenate([rows, hashed_features.rows], dtype=np.int32),
        np.concatenate(
            [columns, hashed_features.columns + dense.shape[1]], dtype=np.int32
        ),
        np.concatenate([dense.ravel(), hashed_features.values], dtype=np.float32),
    )


def _predict(
    parameters: np.ndarray, features: _SparseMatrix
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's predicted probability and its weighted feature sum per latent factor."""
    rows, columns, values = features
    logits = np.bincount(rows, parameters[0][columns] * values)
    factor_sums = []
    for factor in parameters[1:]:
        terms = factor[columns] * values
        factor_sums.append(np.bincount(rows, terms))
        logits += (factor_sums[-1] ** 2 - np.bincount(rows, terms**2)) / 2
    return 0.5 + 0.5 * np.tanh(logits / 2), factor_sums


def _gradient(
    parameters: np.ndarray,
    features: _SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the weighted mean log loss."""
    rows, columns, values = features
    scores, factor_sums = _predict(parameters, features)
    linear_gradients = ((scores - labels) * weights / len(labels))[rows] * values
    interaction_terms = (
        total[rows] - factor[columns] * values
        for total, factor in zip(factor_sums, parameters[1:])
    )
    return np.array(
        [
            np.bincount(columns, linear_gradients * term)
            for term in (1, *interaction_terms)
        ]
    )


def _fit(
    sample: Sample, buckets: int, rank: int, epochs: int, rng: np.random.Generator
) -> QualityModel:
    """Train with mini-batch AdaGrad, updating only the features present in each batch."""
    n_docs = len(sample.texts)
    parameters = np.zeros((1 + rank, 1 + _N_STATISTICS + buckets), np.float32)
    if not n_docs:
        return QualityModel(parameters, np.zeros(_N_STATISTICS), np.ones(_N_STATISTICS))

    batches = np.array_split(
        rng.permutation(n_docs), math.ceil(n_docs / _MINIBATCH_DOCS)
    )
    raw_features = [
        _extract_features(sample.texts.take(rows), sample.extras[0].take(rows), buckets)
        for rows in batches
    ]
    statistics = np.concatenate([statistics for statistics, _ in raw_features])
    centre = statistics.mean(0)
    spread = statistics.std(0) + 0.01
    weights = sample.weights / sample.weights.mean()
    parameters[1:] = rng.normal(0, 0.01, parameters[1:].shape)
    squared_gradients = np.full_like(parameters, 1e-3)
    for step in range(max(_MIN_STEPS, epochs * len(batches))):
        batch_indices = batches[step % len(batches)]
        features = _assemble_features(
            *raw_features[step % len(batches)], centre, spread
        )
        active_columns, columns = np.unique(features.columns, return_inverse=True)
        active_parameters = parameters[:, active_columns]
        features = features._replace(columns=columns)
        gradient = _gradient(
            active_parameters,
            features,
            sample.labels[batch_indices],
            weights[batch_indices],
        )
        gradient += (
            np.where(
                active_columns > _N_STATISTICS, _HASHED_PENALTY, _STATISTIC_PENALTY
            )
            * active_parameters
        )
        squared_gradients[:, active_columns] += gradient**2
        parameters[:, active_columns] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_gradients[:, active_columns])
        )
    return QualityModel(parameters, centre, spread)
