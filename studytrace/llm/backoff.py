"""Stupid-backoff scores from a corpus's own n-gram counts (Brants et al., 2007).

Logically this is a join: explode documents into n-grams, aggregate them into a hash-partitioned
count table, join the n-grams to that table, and sum the scores per document.

One row per n-gram would shuffle many times the corpus size. Instead, each block of documents
pre-aggregates its n-grams and emits the partial counts as one packed row per partition. Each
partition sums these into its slice of the count table and responds with the totals in the same
order. When there are too many blocks for one shuffle, a multi-stage tree aggregation is used.
Either way, no task receives more than ``fan_out`` entries for one n-gram, however frequent it is.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from studytrace.llm.texts import (
    lengths_to_offsets,
    mix64,
    sanitise_text,
    tokenise_words,
)
from studytrace.session import shuffle_partitions, task_count
from studytrace.sources.scratch import materialize

# Number of hash bits in an n-gram key. With 10^13 n-grams, one in 7,000 collides.
KEY_BITS = 56
# Reserved key for the empty n-gram, whose count is the total number of words.
_TOTAL_WORDS_KEY = 0
_MIN_BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 16

_NODE_COLUMNS = ("partition", "origin")
_PACKED_COUNTS_SCHEMA = (
    "partition bigint, origin bigint, sender bigint, keys binary, counts binary"
)
_RESPONSES_SCHEMA = "partition bigint, origin bigint, sender bigint, counts binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log_score double, matches array<bigint>"
)


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    counted: Column | None = None,
    block_bytes: int = 8 << 20,
    fan_out: int = 4096,
) -> DataFrame:
    """Score each document's ``text`` against the n-gram counts of all other ``counted`` documents.

    Text is lower-cased and split on whitespace. A word's score is the relative frequency of the
    longest n-gram (up to ``order`` words) that ends at it and occurs in another document, times
    ``backoff`` for each context word dropped. Unigram counts use add-one smoothing.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of natural logs), ``perplexity`` and
    ``matches`` (the number of words scored at each n-gram length, starting at 1). Null and empty
    texts have no words, a ``log_score`` of 0 and a null perplexity. Duplicate rows are separate
    documents. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or fan_out < 2:
        raise ValueError("order must be at least 1, and fan_out at least 2.")
    spark = docs.sparkSession
    is_counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    input_df = docs.select(
        F.col("doc_id").cast("bigint"), "text", is_counted.alias("counted")
    )
    input_df, n_blocks = _assign_blocks(input_df, block_bytes)
    first_stage, *later_stages = _plan_shuffle_stages(n_blocks, fan_out)

    def group_by_node(df: DataFrame) -> GroupedData:
        """Repartition and group by node so the aggregation and response passes share a shuffle."""
        return df.repartition(
            min(n_blocks, shuffle_partitions(spark)), *_NODE_COLUMNS
        ).groupBy(*_NODE_COLUMNS)

    def count_ngrams(block: pa.Table) -> pa.Table:
        return first_stage.send(
            _get_node_key(block), *_extract_ngrams(block, order).count_table()
        )

    def forward_counts(level: GroupedData, stage: _ShuffleStage) -> DataFrame:
        return level.applyInArrow(
            lambda partials: stage.forward(partials), _PACKED_COUNTS_SCHEMA
        )

    def score_documents(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(
            block,
            _extract_ngrams(block, order),
            _unpack_corpus_counts(responses),
            backoff,
        )

    blocks = group_by_node(input_df)
    levels = [group_by_node(blocks.applyInArrow(count_ngrams, _PACKED_COUNTS_SCHEMA))]
    for stage in later_stages:
        levels.append(group_by_node(forward_counts(levels[-1], stage)))
    responses_df = levels.pop().applyInArrow(
        lambda partials: first_stage.answer(partials), _RESPONSES_SCHEMA
    )
    for level in reversed(levels):
        cogrouped = level.cogroup(group_by_node(responses_df))
        responses_df = cogrouped.applyInArrow(
            lambda partials, responses: first_stage.relay(partials, responses),
            _RESPONSES_SCHEMA,
        )
    scores_df = blocks.cogroup(group_by_node(responses_df)).applyInArrow(
        score_documents, _SCORES_SCHEMA
    )
    perplexity = F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity")
    return scores_df.select("doc_id", "n_words", "log_score", perplexity, "matches")


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add the node key of each row's block, and return the DataFrame and the number of blocks.

    Hashing id and text spreads duplicate texts across blocks, but not rows that share both values.
    If the rows of a duplicate id exceed the block size, all rows get a unique id to hash instead
    and are materialized, so that a retry assigns them to the same blocks.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    sizes_df = df.groupBy("doc_id").agg(
        F.sum(row_bytes).alias("n"), F.count("*").alias("n_rows")
    )
    duplicate_bytes = F.when(F.col("n_rows") > 1, F.col("n"))
    n_bytes, max_duplicate_bytes = sizes_df.agg(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.max(duplicate_bytes))
    ).first()
    n_tasks = task_count(df.sparkSession, n_bytes, _MIN_BLOCK_BYTES)
    n_blocks = max(math.ceil(n_bytes / block_bytes), n_tasks)
    hash_columns = ["doc_id", "text"]
    if max_duplicate_bytes > block_bytes:
        numbered_df = df.withColumn("row", F.monotonically_increasing_id())
        df = materialize(numbered_df)
        hash_columns = ["row"]
    origin = F.pmod(F.xxhash64(*hash_columns), F.lit(n_blocks))
    node_columns = {"partition": F.lit(0).cast("bigint"), "origin": origin}
    return (
        df.withColumns({"text": sanitise_text("text"), **node_columns}).drop("row"),
        n_blocks,
    )


class _NGrams(NamedTuple):
    """Per-word arrays for a block: row index, position, counted flag and trailing n-gram keys."""

    rows: np.ndarray
    places: np.ndarray
    counted: np.ndarray
    keys_by_length: list[np.ndarray]

    def count_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's sorted distinct keys and their frequencies in counted documents."""
        keys = [np.array([_TOTAL_WORDS_KEY], np.uint64)]
        counts = [np.array([self.counted.sum()])]
        for context_length, all_keys in enumerate(self.keys_by_length):
            for is_counted in (True, False):
                mask = (self.places >= context_length) & (self.counted == is_counted)
                distinct_keys, frequencies = np.unique(
                    all_keys[mask], return_counts=True
                )
                keys.append(distinct_keys)
                counts.append(frequencies * is_counted)
        return _sum_counts_by_key(np.concatenate(keys), np.concatenate(counts))[:2]


def _extract_ngrams(block: pa.Table, order: int) -> _NGrams:
    words = tokenise_words(block["text"].combine_chunks())
    positions = (
        np.arange(len(words.rows))
        - lengths_to_offsets(np.bincount(words.rows))[words.rows]
    )
    hashes = [words.hashes()]
    while len(hashes) < order:
        hashes.append(mix64(mix64(np.roll(hashes[-1], 1)) + hashes[0]))
    keys = [
        np.maximum(hashed >> 64 - KEY_BITS, _TOTAL_WORDS_KEY + 1) for hashed in hashes
    ]
    return _NGrams(words.rows, positions, block["counted"].to_numpy()[words.rows], keys)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge sorted runs of keys and return the distinct keys, summed counts and inverse indices."""
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    is_first = np.concatenate([[True], keys[1:] != keys[:-1]])
    inverse = np.empty(len(keys), np.int32)
    inverse[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    return (
        keys[is_first],
        np.add.reduceat(counts[sort_order], np.flatnonzero(is_first)),
        inverse,
    )


def _leave_one_out_counts(ngrams: _NGrams, totals: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the count in other documents of the n-gram ending at each word."""
    table_keys, _ = ngrams.count_table()
    for context_length, keys in enumerate(ngrams.keys_by_length):
        has_context = ngrams.places >= context_length
        distinct_keys, inverse = np.unique(keys[has_context], return_inverse=True)
        corpus_counts = totals[np.searchsorted(table_keys, distinct_keys)][inverse]
        doc_ngram_keys = ngrams.rows[has_context] * len(distinct_keys) + inverse
        _, inverse, doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        counts = np.zeros(len(keys), np.int64)
        counts[has_context] = (
            corpus_counts - doc_counts[inverse] * ngrams.counted[has_context]
        )
        yield counts


def _score_block(
    block: pa.Table, ngrams: _NGrams, totals: np.ndarray, backoff: float
) -> pa.Table:
    order = len(ngrams.keys_by_length)
    n_words = np.bincount(ngrams.rows, minlength=len(block))
    n_other_words = totals[0] - n_words[ngrams.rows] * ngrams.counted
    counts_by_length = _leave_one_out_counts(ngrams, totals)
    lower_order_counts = next(counts_by_length)
    ratios = (lower_order_counts + 1) / (n_other_words + 1)
    context_used = np.zeros(len(lower_order_counts), np.int64)
    for context_length, counts in enumerate(counts_by_length, 1):
        matched = np.flatnonzero(counts)
        ratios[matched] = counts[matched] / np.maximum(
            lower_order_counts[matched - 1], counts[matched]
        )
        context_used[matched], lower_order_counts = context_length, counts
    backoff_steps = np.minimum(ngrams.places, order - 1) - context_used
    log_scores = np.bincount(
        ngrams.rows, np.log(ratios) + backoff_steps * math.log(backoff), len(block)
    )
    matches = np.bincount(
        ngrams.rows * order + context_used, minlength=len(block) * order
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": n_words,
            "log_score": log_scores.astype(np.float64),
            "matches": pa.ListArray.from_arrays(
                np.arange(len(block) + 1) * order, matches
            ),
        }
    )


class _ShuffleStage(NamedTuple):
    """One stage of the tree aggregation from document blocks to count table partitions.

    A node holds one ``partition`` of the key space, aggregated over one ``origin`` (a group of
    blocks). Each stage splits a partition into ``branches`` ranges of ``width`` keys, and merges
    ``branches`` origins into one.
    """

    branches: int
    width: int

    def send(
        self, node_key: tuple[int, int], keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        partitions = (keys // np.uint64(self.width)).view(np.int64)
        starts = np.flatnonzero(np.diff(partitions, prepend=-1))
        spans = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        return pa.table(
            {
                "partition": partitions[starts],
                "origin": np.full(len(spans), node_key[1] // self.branches),
                "sender": np.full(len(spans), node_key[1]),
                "keys": _compress_arrays(
                    [np.diff(keys[span].view(np.int64), prepend=0) for span in spans]
                ),
                "counts": _compress_arrays([counts[span] for span in spans]),
            }
        )

    def forward(self, partials: pa.Table) -> pa.Table:
        """Merge a node's partial counts and partition them for the next level."""
        return self.send(_get_node_key(partials), *_merge_packed_counts(partials)[:2])

    def answer(self, partials: pa.Table) -> pa.Table:
        """Merge partial counts at the final level and return the totals for each sender's keys."""
        _, totals, indices_by_sender = _merge_packed_counts(partials)
        return self._reply(partials, [totals[indices] for indices in indices_by_sender])

    def relay(self, partials: pa.Table, responses: pa.Table) -> pa.Table:
        """In the response pass, join each sender's keys to the totals this node received."""
        totals, (_, _, indices_by_sender) = _unpack_corpus_counts(
            responses
        ), _merge_packed_counts(partials)
        return self._reply(partials, [totals[indices] for indices in indices_by_sender])

    def _reply(
        self, partials: pa.Table, totals_by_sender: list[np.ndarray]
    ) -> pa.Table:
        partition, _ = _get_node_key(partials)
        return pa.table(
            {
                "partition": np.full(len(partials), partition // self.branches),
                "origin": partials["sender"],
                "sender": np.full(len(partials), partition),
                "counts": _compress_arrays(totals_by_sender),
            }
        )


def _plan_shuffle_stages(n_blocks: int, fan_out: int) -> list[_ShuffleStage]:
    n_stages = next(n for n in range(1, 64) if fan_out**n >= n_blocks)
    branches = next(n for n in range(1, fan_out + 1) if n**n_stages >= n_blocks)
    width = -(-(2**KEY_BITS) // branches**n_stages)
    return [
        _ShuffleStage(branches, width * branches**remaining)
        for remaining in reversed(range(n_stages))
    ]


def _get_node_key(table: pa.Table) -> tuple[int, int]:
    return tuple(table[name][0].as_py() for name in _NODE_COLUMNS)


def _merge_packed_counts(
    partials: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    keys = [
        np.cumsum(deltas).view(np.uint64)
        for deltas in _decompress_arrays(partials["keys"])
    ]
    distinct_keys, sums, inverse = _sum_counts_by_key(
        np.concatenate(keys), np.concatenate(_decompress_arrays(partials["counts"]))
    )
    return (
        distinct_keys,
        sums,
        np.split(inverse, lengths_to_offsets(list(map(len, keys)))[1:-1]),
    )


def _unpack_corpus_counts(responses: pa.Table) -> np.ndarray:
    """Return the corpus counts for a node's keys, in key order."""
    return np.concatenate(_decompress_arrays(responses.sort_by("sender")["counts"]))


def _compress_arrays(arrays: list[np.ndarray]) -> pa.Array:
    """Compress each array by byte plane, so that small integers compress well."""
    compressor = zstandard.ZstdCompressor(level=1)
    compressed = []
    for values in arrays:
        planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
        stream = compressor.compressobj(size=planes.size)
        blocks = (
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        )
        compressed.append(b"".join(blocks) + stream.flush())
    return pa.array(compressed, pa.binary())


def _decompress_arrays(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(data), np.uint8) for data in compressed.to_pylist()
    )
    return [
        np.ascontiguousarray(data.reshape(8, -1).T).view("<i8").ravel()
        for data in planes
    ]
