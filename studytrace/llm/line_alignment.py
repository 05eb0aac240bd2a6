"""Remove duplicated blocks of lines using pairwise document alignment.

Each document is paired with the earliest documents containing its rare lines. Blocks that patience
diff aligns with those documents are removed, tolerating small edits. A line shorter than the
minimum block size is looked up as part of a run: the shortest sequence of lines starting or ending
at it that reaches that size. If edits break every run, the candidate source is found from the
rarest line in each region of shared lines.

Frequent runs are boilerplate with no meaningful source, so they are removed without alignment.
Blocks are therefore detected at any frequency, and the number of candidate pairs stays linear in
the number of lines regardless of how many copies exist.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studytrace.functions.values import all_not_null
from studytrace.llm.tables import unique_column_name
from studytrace.llm.texts import lengths_to_offsets, mix64
from studytrace.sources.scratch import materialize

_WHITESPACE = " \t\r\v\f"


class _AlignmentConfig(NamedTuple):
    min_chars: int
    max_edit: int
    max_rare_uses: int


def remove_copied_blocks(
    docs: DataFrame,
    min_block_chars: int = 40,
    max_edit_lines: int = 1,
    max_rare_uses: int = 100,
    report_as: tuple[str, str] = ("removed_lines", "copied_from"),
) -> DataFrame:
    """Remove blocks of ``text`` that also appear in a document with a smaller ``doc_id``.

    Lines are trimmed before comparison. Blocks shorter than ``min_block_chars`` are kept because
    they may match by chance. All others are removed, regardless of how often the block or its lines
    occur in the corpus. A block can span gaps of up to ``max_edit_lines`` changed, inserted or
    deleted lines; the edited lines are kept. Runs occurring more than ``max_rare_uses`` times are
    considered frequent.

    Adds or replaces the two columns named in ``report_as``: the zero-based numbers of the removed
    lines and the source document ids. All rows and other columns are preserved. Rows with a null id
    or null or empty text are unchanged, and a full duplicate ends up with empty text. A text is
    never compared with itself or with rows sharing its id. Texts are never truncated, and empty
    input returns no rows.
    """
    # Ids may not be unique, so key each document by its id and text hash.
    version = F.xxhash64("text").alias("version")
    trimmed = F.transform(
        _split_lines("text"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    ).alias("lines")
    hashed_docs = docs.filter(all_not_null("doc_id", "text")).select(
        "doc_id", version, trimmed
    )
    hashed_docs = hashed_docs.select(
        "doc_id",
        "version",
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("lengths"),
    )
    hashed_docs = materialize(hashed_docs.distinct())
    config = _AlignmentConfig(min_block_chars, max_edit_lines, max_rare_uses)
    candidates = _find_alignment_candidates(
        hashed_docs,
        materialize(_find_shared_spans(hashed_docs, min_block_chars)),
        config,
    )

    @F.arrow_udf("is_copied array<boolean>, copied_from array<bigint>")
    def align(
        hashes: pa.Array, lengths: pa.Array, candidate_lists: pa.Array
    ) -> pa.Array:
        columns = (
            map(lambda scalar: scalar.as_py(), array)
            for array in (hashes, lengths, candidate_lists)
        )
        results = [_find_copied_lines(*row, config) for row in zip(*columns)]
        fields = {
            "is_copied": pa.list_(pa.bool_()),
            "copied_from": pa.list_(pa.int64()),
        }
        return pa.array(results, pa.struct(fields))

    result_name = unique_column_name(docs, "verdict")
    alignment = align("hashes", "lengths", "partners").alias("found")
    results = hashed_docs.join(candidates, ["doc_id", "version"]).select(
        "doc_id", "version", alignment
    )
    results, result_col = results.select(F.struct("*").alias(result_name)), F.col(
        result_name
    )
    join_condition = (result_col["doc_id"] == F.col("doc_id")) & (
        result_col["version"] == F.xxhash64("text")
    )
    edits = dict(
        zip(("text", *report_as), _build_edit_columns(result_col["found"]), strict=True)
    )
    return (
        docs.join(results, join_condition, "left").withColumns(edits).drop(result_name)
    )


def _build_edit_columns(alignment: Column) -> tuple[Column, Column, Column]:
    is_copied = alignment["is_copied"]
    retained_lines = F.filter(_split_lines("text"), lambda _, index: ~is_copied[index])
    removed_indices = F.array_compact(
        F.transform(is_copied, lambda copied, index: F.when(copied, index))
    )
    text = F.when(is_copied.isNull(), F.col("text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    return (
        text,
        F.coalesce(removed_indices, F.array()),
        F.coalesce(alignment["copied_from"], F.array()),
    )


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _find_shared_spans(hashed_docs: DataFrame, min_chars: int) -> DataFrame:
    """Find lines and runs seen in an earlier document, with their first occurrence and count."""

    @F.arrow_udf("array<struct<hash bigint, chars bigint, start int, end int>>")
    def extract_spans(hashes: pa.Array, lengths: pa.Array) -> pa.Array:
        sizes = hashes.value_lengths().to_numpy()
        flattened = (array.flatten().to_numpy() for array in (hashes, lengths))
        rows, *fields = _build_spans(*flattened, sizes, min_chars)
        offsets = pa.array(
            lengths_to_offsets(np.bincount(rows, minlength=len(sizes))), pa.int32()
        )
        span_structs = pa.StructArray.from_arrays(
            fields, ["hash", "chars", "start", "end"]
        )
        return pa.ListArray.from_arrays(offsets, span_structs)

    spans = hashed_docs.select(
        "doc_id", "version", F.inline(extract_spans("hashes", "lengths"))
    )
    occurrence = F.expr(
        "struct(doc_id AS id, version AS its_version, start AS its_start)"
    )
    span_stats = spans.groupBy("hash").agg(
        F.min(occurrence).alias("first"), F.count("*").alias("uses")
    )
    duplicate_spans = spans.join(
        materialize(span_stats.filter("uses > 1")), "hash"
    ).filter("first.id < doc_id")
    return duplicate_spans.select(
        "doc_id", "version", "start", "end", "chars", "uses", "first.*"
    )


def _find_alignment_candidates(
    hashed_docs: DataFrame, spans: DataFrame, config: _AlignmentConfig
) -> DataFrame:
    """Collect each document's candidate sources into a ``partners`` column.

    Each candidate has an id, ``leads`` (pairs of line ranges that may align) and line hashes. The
    hashes are sliced to the range the leads cover, so a large document is not shuffled in full to
    every document that quotes it. Candidates matched on frequent runs carry no hashes.
    """
    doc_keys = ["doc_id", "version"]
    source_keys = ["id", "its_version"]
    runs = spans.filter(F.col("chars") >= config.min_chars)
    runs = runs.withColumn("its_end", F.expr("its_start + end - start"))
    is_rare = F.col("uses") <= config.max_rare_uses
    ranges = F.sort_array(
        F.collect_list(F.struct("start", "end", "its_start", "its_end"))
    )
    rare_spans = runs.filter(is_rare).unionByName(_select_rarest_spans(spans, config))
    rare_pairs = materialize(
        rare_spans.groupBy(*doc_keys, *source_keys).agg(ranges.alias("leads"))
    )
    frequent_pairs = (
        runs.filter(~is_rare)
        .groupBy(*doc_keys, *source_keys)
        .agg(ranges.alias("leads"))
    )

    source_docs = hashed_docs.select(*doc_keys, "hashes").toDF(*source_keys, "hashes")
    source_start = F.array_min("leads.its_start")
    source_end = F.array_max("leads.its_end")
    slice_columns = {
        "first": source_start,
        "hashes": F.slice("hashes", source_start + 1, source_end - source_start),
    }
    return (
        rare_pairs.join(source_docs, source_keys)
        .withColumns(slice_columns)
        .unionByName(frequent_pairs, allowMissingColumns=True)
        .groupBy(doc_keys)
        .agg(F.collect_list(F.struct("id", "leads", *slice_columns)).alias("partners"))
    )


def _select_rarest_spans(spans: DataFrame, config: _AlignmentConfig) -> DataFrame:
    """Build a candidate range from the rarest span of each shared region with short lines."""
    start = F.col("start")
    end = F.col("end")
    chars = F.col("chars")
    doc_window = Window.partitionBy("doc_id", "version").orderBy(start, end)
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    region_window = Window.partitionBy("doc_id", "version", "stretch")
    lines_before = start - F.min(start).over(region_window)
    lines_after = F.max(end).over(region_window) - start
    meets_min_chars = (
        F.sum(F.when(end == start + 1, chars)).over(region_window) >= config.min_chars
    )
    range_columns = {
        "start": start - lines_before,
        "end": start + lines_after,
        "its_start": F.greatest(
            F.col("its_start") - lines_before * (1 + config.max_edit), F.lit(0)
        ),
        "its_end": F.col("its_start") + lines_after * (1 + config.max_edit),
        "is_rarest": F.row_number().over(region_window.orderBy("uses", start, end))
        == 1,
        "is_needed": meets_min_chars
        & (F.min(chars).over(region_window) < config.min_chars),
    }
    return (
        spans.withColumn("opens", start > prev_max_end + config.max_edit)
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .withColumns(range_columns)
        .filter("is_rarest AND is_needed")
        .select(*spans.columns, "its_end")
    )


def _build_spans(
    hashes: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, min_chars: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash, character count, start and end of each span.

    ``hashes`` and ``lengths`` are flattened across texts; ``sizes`` holds each text's line count.
    """
    char_offsets = lengths_to_offsets(lengths)
    doc_offsets = lengths_to_offsets(sizes)
    min_span_chars = max(min_chars, 1)
    lines, rows = np.arange(len(lengths)), np.repeat(np.arange(len(sizes)), sizes)
    forward_ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_span_chars)
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_span_chars, "right") - 1
    )
    has_forward_run = forward_ends <= doc_offsets[rows + 1]
    has_backward_run = (backward_starts >= doc_offsets[rows]) & (
        forward_ends[backward_starts] != lines + 1
    )
    is_span = np.column_stack(
        [has_forward_run, has_backward_run, (lengths > 0) & (lengths < min_span_chars)]
    )
    span_fields = (
        (rows, rows, rows),
        (lines, backward_starts, lines),
        (forward_ends, lines + 1, lines + 1),
    )
    rows, starts, ends = (np.column_stack(field)[is_span] for field in span_fields)
    relative_bounds = (
        (bound - doc_offsets[rows]).astype(np.int32) for bound in (starts, ends)
    )
    return (
        rows,
        _hash_spans(hashes, starts, ends),
        char_offsets[ends] - char_offsets[starts],
        *relative_bounds,
    )


def _hash_spans(
    hashes: Sequence[int], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each span from its size and the two windows of 2**k lines that cover it.

    Doubling the window width avoids quadratic time on spans with many blank lines.
    """
    window_hashes = np.asarray(hashes, np.int64).view(np.uint64)
    width = 1
    sizes = ends - starts
    span_hashes = mix64(sizes.astype(np.uint64))
    while width <= sizes.max(initial=0):
        indices = np.flatnonzero(sizes // width == 1)
        span_hashes[indices] = (
            mix64(span_hashes[indices] + window_hashes[starts[indices]])
            + window_hashes[ends[indices] - width]
        )
        window_hashes = mix64(mix64(window_hashes[:-width]) + window_hashes[width:])
        width = 2 * width
    return span_hashes.view(np.int64)


def _find_copied_lines(
    hashes: list[int],
    lengths: list[int],
    candidates: list[dict],
    config: _AlignmentConfig,
) -> tuple[list[bool], list[int]]:
    copied_lines, source_ids = set(), set()
    for candidate in candidates:
        if candidate["hashes"] is None:
            lines = {
                line
                for span in candidate["leads"]
                for line in _candidate_line_range(span)
            }
        else:
            lines = _find_aligned_lines(hashes, lengths, candidate, config)
        if lines:
            copied_lines |= lines
            source_ids.add(candidate["id"])
    return [line in copied_lines for line in range(len(hashes))], sorted(source_ids)


def _find_aligned_lines(
    hashes: list[int], lengths: list[int], candidate: dict, config: _AlignmentConfig
) -> set[int]:
    """Return the line numbers of blocks that align with the candidate and meet the minimum size.

    A diff preserves order, so it matches each block at most once and misses moved blocks. Unmatched
    candidate spans are split into two halves and realigned.
    """
    copied_lines = set()
    pending = [candidate["leads"]]
    while pending:
        spans = pending.pop()
        start, end = spans[0]["start"], max(span["end"] for span in spans)
        source_start = min(span["its_start"] for span in spans) - candidate["first"]
        source_end = max(span["its_end"] for span in spans) - candidate["first"]
        hash_slices = candidate["hashes"][source_start:source_end], hashes[start:end]
        for block in find_aligned_blocks(
            *hash_slices, lengths[start:end], config.min_chars, config.max_edit
        ):
            copied_lines.update(start + line for line in block)
        if len(spans) > 1:
            unmatched = [
                span
                for span in spans
                if not copied_lines.issuperset(_candidate_line_range(span))
            ]
            pending += filter(
                None,
                (unmatched[: len(unmatched) // 2], unmatched[len(unmatched) // 2 :]),
            )
    return copied_lines


def _candidate_line_range(span: dict) -> range:
    return range(span["start"], span["end"])


def find_aligned_blocks(
    earlier: Sequence,
    later: Sequence,
    lengths: Sequence[int],
    min_chars: int,
    max_edit: int,
) -> list[list[int]]:
    """Return the line indices in ``later`` of each block that aligns with ``earlier``.

    ``lengths`` holds the line lengths of ``later``. Segments are merged across an edit only if each
    has at least a quarter of ``min_chars``, since shorter ones may match by chance.
    """

    def chain_matches(
        matches: list, max_gap: int, min_chain_chars: float
    ) -> list[list]:
        chains = []
        for match in matches:
            if (
                not chains
                or max(a - b for a, b in zip(match, chains[-1][-1])) > max_gap + 1
            ):
                chains.append([])
            chains[-1].append(match)
        return [
            chain
            for chain in chains
            if sum(lengths[index] for _, index in chain) >= min_chain_chars
        ]

    segments = chain_matches(patience_diff(earlier, later), 0, min_chars / 4)
    blocks = chain_matches(
        [match for segment in segments for match in segment], max_edit, min_chars
    )
    return [[index for _, index in block] for block in blocks]


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[tuple[int, int]]:
    """Return the sorted index pairs of the lines matched by patience diff.

    Lines that occur exactly once on each side anchor the alignment. Each gap between anchors is
    stripped of its common prefix and suffix, then aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        left_positions, right_positions = _unique_line_positions(
            left, a, a_end
        ), _unique_line_positions(right, b, b_end)
        common = [
            (index, right_positions[line])
            for line, index in left_positions.items()
            if line in right_positions
        ]
        if anchors := _longest_increasing_subsequence(common):
            matches += anchors
            for next_a, next_b in [*anchors, (a_end, b_end)]:
                gaps.append((a, next_a, b, next_b))
                a, b = next_a + 1, next_b + 1
    return sorted(matches)


def _unique_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, int]:
    counts = Counter(lines[start:end])
    return {
        lines[index]: index for index in range(start, end) if counts[lines[index]] == 1
    }


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
