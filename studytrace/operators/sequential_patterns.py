"""Mine frequent tag subsequences from student histories, allowing arbitrary gaps.

Patterns are extended one tag at a time (Pei et al., "PrefixSpan", 2001). Each task finds where the
earliest match of each frequent pattern ends in each of its histories, and counts the tags in the
remaining suffix. Only those counts are shuffled, not the histories.

Long histories are split into chunks (``pieces``). For the current patterns, the only relevant rows
in a chunk are those that end the earliest match of a subpattern and the last occurrence of each
tag. Chunks are compacted to those rows and merged by tree reduction into one short history.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrace.functions.arrays import (
    expand_ranges,
    matrix_to_lists,
    lists_to_matrix,
    lengths_to_offsets,
)
from studytrace.functions.values import all_not_null, row_count_for_share
from studytrace.operators.logs import TIME_ORDER
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize, workspace

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FAN_IN = 32
# Approximate limit on the number of elements in each of a task's working arrays.
_MAX_ARRAY_VALUES = 1 << 20


def mine_frequent_sequences(
    log: DataFrame,
    min_share: float = 0.02,
    min_users: int = 20,
    piece_rows: int = 16_384,
    patterns_per_pass: int = 100_000,
) -> DataFrame:
    """Return every frequent sequence of ``tags``, of any length, with its support ``n_users``.

    The minimum support is ``min_share`` of the students with a tagged row, and at least
    ``min_users``. ``confidence`` is a sequence's support divided by the support of that sequence
    without its last tag. Each pass over the histories extends about ``patterns_per_pass`` patterns,
    and only those are broadcast.
    """
    events = log.filter(all_not_null("user_id", "tag")).select(
        "user_id", *TIME_ORDER, "tag"
    )
    with workspace(log.sparkSession) as store:
        pieces = store(_split_histories(events, piece_rows))
        n_students, last_piece = pieces.agg(
            F.count_if(F.col("piece") == 0), F.max("piece")
        ).first()
        min_support = max(row_count_for_share(n_students, min_share), min_users, 1)
        extend = partial(
            _find_frequent_extensions, pieces, last_piece or 0, min_support
        )
        levels = [store(extend(np.zeros((1, 0), np.int32), np.array([n_students])))]
        while n_passes := math.ceil(levels[-1].count() / patterns_per_pass):
            extensions = (
                store(extend(*_collect_patterns(levels[-1], i, n_passes)))
                for i in range(n_passes)
            )
            levels.append(reduce(DataFrame.union, extensions))
        return materialize(reduce(DataFrame.union, levels))


def _split_histories(events: DataFrame, piece_rows: int) -> DataFrame:
    window_cols = {"place": Running(F.lit(1)), "n_rows": Total(F.lit(1))}
    piece = F.floor((F.col("place") - 1) / piece_rows).alias("piece")
    return (
        with_window_columns(events, ["user_id"], TIME_ORDER, **window_cols)
        .groupBy("user_id", piece, (F.col("n_rows") > piece_rows).alias("is_split"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "tag")))["tag"].alias("tags")
        )
    )


def _collect_patterns(
    level: DataFrame, bucket: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect one hash bucket of patterns as sorted matrix rows, with their support counts."""
    table = level.filter(
        F.pmod(F.xxhash64("tags"), F.lit(n_buckets)) == bucket
    ).toArrow()
    patterns = (
        lists_to_matrix(table["tags"]) if len(table) else np.zeros((0, 1), np.int32)
    )
    order = np.lexsort(patterns.T[::-1])
    return patterns[order], table["n_users"].to_numpy()[order]


def _find_frequent_extensions(
    pieces: DataFrame,
    last_piece: int,
    least: int,
    patterns: np.ndarray,
    n_users: np.ndarray,
) -> DataFrame:
    histories = pieces.filter(~F.col("is_split")).select("tags")
    if last_piece:
        histories = histories.union(
            _merge_split_histories(pieces.filter("is_split"), last_piece, patterns)
        )
    prefixes = {
        "stem": np.arange(len(patterns)),
        "tags": matrix_to_lists(patterns),
        "n_stem": n_users,
    }
    prefixes = pieces.sparkSession.createDataFrame(pa.table(prefixes))
    return (
        histories.mapInArrow(
            partial(_count_extensions, patterns), "stem long, tag int, n long"
        )
        .groupBy("stem", "tag")
        .agg(F.sum("n").alias("n_users"))
        .filter(F.col("n_users") >= least)
        .join(F.broadcast(prefixes), "stem")
        .selectExpr(
            "concat(tags, array(tag)) AS tags",
            "n_users",
            "n_users / n_stem AS confidence",
        )
    )


def _merge_split_histories(
    pieces: DataFrame, last_piece: int, patterns: np.ndarray
) -> DataFrame:
    """Merge each split history into a compacted one with the same pattern extensions."""
    pieces = pieces.select("user_id", "piece", "tags")
    merged_tags = F.flatten(
        F.sort_array(F.collect_list(F.struct("piece", "tags")))["tags"]
    )
    while last_piece:
        compacted = pieces.mapInArrow(
            partial(_compact_histories, patterns), pieces.schema
        )
        groups = compacted.groupBy("user_id", F.floor(F.col("piece") / _FAN_IN))
        pieces = groups.agg(merged_tags).toDF(*pieces.columns)
        last_piece = last_piece // _FAN_IN
    return pieces.select("tags")


class _HistoryIndex:
    """Concatenated histories with an inverted index from tag to positions."""

    def __init__(self, tag_lists: pa.ListArray):
        self.tags = tag_lists.flatten().to_numpy()
        self.offsets = lengths_to_offsets(tag_lists.value_lengths())
        tag_order = np.argsort(self.tags, kind="stable")
        sorted_tags = self.tags[tag_order].astype(np.int64)
        self.keys = np.append(sorted_tags * len(tag_order) + tag_order, 2**62)
        history_ids = np.searchsorted(self.offsets, tag_order, "right")
        is_last = np.append(
            (np.diff(sorted_tags) != 0) | (np.diff(history_ids) != 0), True
        )
        self.last_places = np.sort(tag_order[is_last])

    def first_ends(self, patterns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the earliest matches as (prefix, history, end position) arrays, per prefix length.

        Lengths start at 0. ``patterns`` must be sorted, and the distinct prefixes of each length
        are numbered in that order.
        """
        histories = np.arange(len(self.offsets) - 1)
        ends = self.offsets[:-1] - 1
        prefixes = 0 * histories
        is_new_prefix = np.arange(len(patterns)) == 0
        yield prefixes, histories, ends
        for column in patterns.T.astype(np.int64):
            parents = np.flatnonzero(np.append(is_new_prefix, True))
            is_new_prefix[1:] |= np.diff(column) != 0
            children = np.flatnonzero(is_new_prefix)
            first_child = np.searchsorted(children, parents)
            sources, prefixes = expand_ranges(
                first_child[prefixes], first_child[prefixes + 1]
            )
            base = column[children[prefixes]] * len(self.tags)
            histories = histories[sources]
            ends = (
                self.keys[np.searchsorted(self.keys, base + ends[sources], "right")]
                - base
            )
            is_match = ends < self.offsets[histories + 1]
            prefixes = prefixes[is_match]
            histories = histories[is_match]
            ends = ends[is_match]
            yield prefixes, histories, ends


def _split_batches(
    batches: Iterator[pa.RecordBatch], n_patterns: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to bound memory use even if every history matches every pattern.

    Yields nothing if there are no patterns.
    """
    for batch in batches:
        if n_patterns:
            size = max(_MAX_ARRAY_VALUES // n_patterns, 1)
            yield from (
                batch[start : start + size] for start in range(0, len(batch), size)
            )


def _count_extensions(
    patterns: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches, len(patterns)):
        index = _HistoryIndex(batch["tags"])
        *_, (prefixes, history_ids, match_ends) = index.first_ends(patterns)
        tags, codes = np.unique(index.tags[index.last_places], return_inverse=True)
        starts = np.searchsorted(index.last_places, match_ends, "right")
        ends = np.searchsorted(index.last_places, index.offsets[history_ids + 1])
        splits = np.flatnonzero(
            np.diff(
                lengths_to_offsets(ends - starts)[:-1] // _MAX_ARRAY_VALUES, prepend=-1
            )
        )
        for lo, hi in pairwise([*splits, len(prefixes)]):
            sources, suffix_indices = expand_ranges(starts[lo:hi], ends[lo:hi])
            pair_keys = prefixes[lo + sources] * len(tags) + codes[suffix_indices]
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            columns = pair_keys // len(tags), tags[pair_keys % len(tags)], counts
            yield pa.record_batch(list(columns), names=["stem", "tag", "n"])


def _compact_histories(
    patterns: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    suffixes = [
        np.unique(patterns[:, start:], axis=0) for start in range(patterns.shape[1])
    ]
    for batch in _split_batches(batches, len(patterns)):
        index = _HistoryIndex(batch["tags"])
        keep_mask = np.zeros(len(index.tags), bool)
        keep_mask[index.last_places] = True
        for suffix in suffixes:
            for _, _, match_ends in list(index.first_ends(suffix))[1:]:
                keep_mask[match_ends] = True
        offsets = lengths_to_offsets(keep_mask)[index.offsets]
        compacted_tags = pa.ListArray.from_arrays(offsets, index.tags[keep_mask])
        yield batch.drop_columns("tags").append_column("tags", compacted_tags)
