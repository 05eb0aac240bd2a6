"""Importance resampling of a corpus towards a target distribution (Xie et al., "DSIR", 2023).

Word n-grams are hashed into buckets. A bucket's gain is the log ratio of its frequency in the
target to its frequency in the corpus. The gains form a small lookup array that each task uses to
score its documents. Adding Gumbel noise to the summed gains and taking the top k is equivalent to
importance sampling without replacement. Quickselect finds the cutoff score, so only the sampled
rows need to be sorted.

Gains and noise are fixed-point integers (natural logs scaled by 1000), so all sums are exact.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.llm.quickselect import key_literal, kth_smallest
from studytrace.llm.texts import (
    Tokens,
    split_batches,
    map_texts,
    translate_and_tokenise,
    sanitise_text,
)
from studytrace.operators.ranking import with_position
from studytrace.operators.vectors import sum_arrays
from studytrace.sources.scratch import materialize

_SCALE = 1000
# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_SAMPLING_ORDER = ["shortfall", "lacks_id", "id", "n_features", "row"]


class ImportanceModel(NamedTuple):
    """The word n-gram orders used as features, and the gain (log ratio) of each hash bucket."""

    orders: np.ndarray
    gains: np.ndarray


def fit_importance(
    corpus: DataFrame,
    target: DataFrame,
    orders: Sequence[int] = (1, 2),
    buckets: int = 10_000,
) -> ImportanceModel:
    """Fit per-bucket gains on the full ``text`` of both DataFrames, with add-one smoothing.

    Duplicate rows are all counted, null texts have no features, and either input may be empty.
    """
    if buckets < 1 or min(orders, default=0) < 1:
        raise ValueError("There must be a bucket, and orders of at least 1.")
    corpus_counts, target_counts = (
        _count_features_by_bucket(df, orders, buckets) + 1.0 for df in (corpus, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    gains = [math.floor(_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(np.array(orders), np.array(gains))


def importance(model: ImportanceModel, text: Column | str = "text") -> Column:
    """Return a struct of the text's ``n_words``, ``n_features`` and ``weight`` (summed gains)."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        words = translate_and_tokenise(texts, _WORD_BYTES)
        rows, buckets = _hash_features(words, model.orders, len(model.gains))
        sums = {
            "n_words": np.bincount(words.rows, minlength=len(texts)),
            "n_features": np.bincount(rows, minlength=len(texts)),
            "weight": np.bincount(rows, model.gains[buckets], len(texts)).astype(
                np.int64
            ),
        }
        return pa.record_batch(sums).to_struct_array()

    return map_texts(
        lambda: compute_weights,
        "n_words bigint, n_features bigint, weight bigint",
        text,
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, ``rank`` per row.

    Samples the top-scoring ``share`` of documents with at least ``min_words`` words, rounding the
    sample size down. Ties are broken by ascending id. The noise depends only on the seed and the
    id, so results are deterministic; a null id is hashed as an empty string and sorts last in ties.
    Duplicate rows are treated as separate documents. Null and empty texts have weight 0, texts are
    not truncated, other columns are ignored, and empty input returns no rows.
    """
    scored, is_sampled = _score_and_select(docs, model, share, min_words, seed)
    sampled = with_position(
        scored.filter(is_sampled), [], _SAMPLING_ORDER, "rank", first=1
    )
    all_docs = sampled.unionByName(scored.filter(~is_sampled), allowMissingColumns=True)
    return all_docs.select("doc_id", "n_features", "weight", "score", "rank")


def sample_documents(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    min_words: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Return the rows sampled by ``resample``, with all input columns and in no particular order.

    Rows are materialized once with their scores, which avoids shuffling text and keeps the sample
    size exact even with duplicate or null ids.
    """
    scored, is_sampled = _score_and_select(
        docs, model, share, min_words, seed, F.struct("*").alias("document")
    )
    return scored.filter(is_sampled).select("document.*")


def _score_and_select(
    docs: DataFrame,
    model: ImportanceModel,
    share: float,
    min_words: int,
    seed: int,
    *extra_cols: Column,
) -> tuple[DataFrame, Column]:
    """Return the materialized scores with ``extra_cols``, and a predicate for the sampled rows."""
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1.")
    weighted = docs.select(
        F.col("doc_id").cast("bigint"), importance(model).alias("sums"), *extra_cols
    )
    ranking_cols = {
        "score": F.col("weight") + _gumbel_noise(seed),
        "row": F.monotonically_increasing_id(),
    }
    scored = materialize(
        weighted.select("*", "sums.*").drop("sums").withColumns(ranking_cols)
    ).withColumns(
        {
            "shortfall": -F.col("score"),
            "lacks_id": F.isnull("doc_id"),
            "id": F.zeroifnull("doc_id"),
        }
    )
    is_eligible = F.col("n_words") >= min_words
    sort_keys = scored.filter(is_eligible).select(_SAMPLING_ORDER)
    sample_size = math.floor(Fraction(str(share)) * sort_keys.count())
    if not sample_size:
        return scored, F.lit(False)
    cutoff = key_literal(
        kth_smallest(sort_keys, _SAMPLING_ORDER, sample_size), sort_keys.schema
    )
    return scored, is_eligible & (F.struct(_SAMPLING_ORDER) <= cutoff)


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    uniform = (
        F.conv(F.sha2(hash_input, 256).substr(1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-_SCALE * F.log(-F.log(uniform)))


def _count_features_by_bucket(
    docs: DataFrame, orders: Sequence[int], buckets: int
) -> np.ndarray:
    """Count features per bucket. Each task emits one array, so frequent words cause no skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in split_batches(batches):
            _, bucket_ids = _hash_features(
                translate_and_tokenise(batch["text"], _WORD_BYTES), orders, buckets
            )
            counts += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch({"counts": [counts]})

    partial_counts = docs.select(sanitise_text("text").alias("text")).mapInArrow(
        count_partition, "counts array<long>"
    )
    totals = sum_arrays(partial_counts, "counts")
    return totals if len(totals) else np.zeros(buckets, np.int64)


def _hash_features(
    words: Tokens, orders: Sequence[int], buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of every n-gram, hashing each distinct n-gram only once."""
    rows, bucket_ids = [], []
    for ngrams in (_word_ngrams(words, order) for order in orders):
        checksums = np.fromiter(
            map(zlib.crc32, ngrams.vocabulary), np.int64, len(ngrams.vocabulary)
        )
        rows.append(ngrams.rows)
        bucket_ids.append((checksums % buckets)[ngrams.codes])
    return np.concatenate(rows), np.concatenate(bucket_ids)


def _word_ngrams(words: Tokens, order: int) -> Tokens:
    """Return each text's space-joined word n-grams of the given order."""
    if order == 1:
        return words
    starts = np.flatnonzero(words.rows[: 1 - order] == words.rows[order - 1 :])
    vocabulary = pa.array(words.vocabulary, pa.binary())
    parts = (vocabulary.take(words.codes[starts + offset]) for offset in range(order))
    ngrams = pc.binary_join_element_wise(*parts, b" ").dictionary_encode()
    ngram_vocabulary = ngrams.dictionary.to_numpy(False).tolist()
    return Tokens(words.rows[starts], ngrams.indices.to_numpy(), ngram_vocabulary)
