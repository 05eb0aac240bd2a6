"""Test patience diff and duplicate block removal in line deduplication."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from studytrace.llm import jobs, line_alignment
from studytrace.llm.line_alignment import (
    find_aligned_blocks,
    patience_diff,
    remove_copied_blocks,
)
from studytrace.llm.tables import DOCUMENTS
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents, prose

LINES = st.lists(st.integers(0, 9), max_size=14)


def make_lines(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [prose(rng, 14) for _ in range(n)]


def collect_kept_lines(spark, docs: list[list[str]], **kwargs) -> list[list[str]]:
    deduplicated = remove_copied_blocks(
        make_documents(spark, map("\n".join, docs)), **kwargs
    )
    return [
        row.text.split("\n") if row.text else [] for row in collect_sorted(deduplicated)
    ]


@given(LINES, LINES)
def test_diff_matches_equal_lines_in_order(left, right):
    matches = patience_diff(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))


@given(st.permutations(range(7)))
def test_diff_of_unique_lines_is_longest_common_subsequence(right):
    increasing_subseqs = (
        subseq
        for n in range(8)
        for subseq in combinations(right, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_diff(range(7), right)) == max(map(len, increasing_subseqs))


def test_unique_lines_anchor_alignment_of_repeated_lines():
    assert patience_diff("xa.b.y", "z.a.b.w") == [(1, 2), (2, 3), (3, 4), (4, 5)]


@given(LINES, LINES)
def test_blocks_without_edits_are_contiguous_in_both_texts(earlier, later):
    for block in find_aligned_blocks(earlier, later, [1] * len(later), 1, 0):
        assert block == list(range(block[0], block[-1] + 1))
        assert bytes(later[i] for i in block) in bytes(earlier)


def test_blocks_span_only_small_edits():
    assert find_aligned_blocks("abcdefgh", "aXcefYZgh", [20] * 9, 40, 1) == [
        [0, 2, 3, 4],
        [7, 8],
    ]


@pytest.mark.parametrize("copies", [50, 5_000])
def test_removes_edited_block_without_contiguous_match(spark, copies):
    block = [f"Item {i} of the list." for i in range(7)]
    unique_lines = [[f"Change {i}", f"Addition {i}"] for i in range(copies)]
    edited = [
        [block[0], change, block[2], addition, block[3]]
        for change, addition in unique_lines
    ]
    scattered = [block[0], "One.", "Two.", block[3], "Three.", "Four.", block[6]]
    docs = [block[:1], block, scattered, *edited]
    assert collect_kept_lines(spark, docs) == [*docs[:3], *unique_lines]


def test_removes_rare_block_only_where_diff_aligns(spark, monkeypatch):
    docs = [make_lines(3, 7)] * 2
    assert collect_kept_lines(spark, docs) == [docs[0], []]
    monkeypatch.setattr(line_alignment, "patience_diff", lambda earlier, later: [])
    assert collect_kept_lines(spark, docs) == docs


def test_keeps_long_lines_only_in_earliest_document(strained_spark):
    rng, pool = random.Random(0), make_lines(300, 0)
    starts_by_doc = ([rng.randrange(300) for _ in range(3)] for _ in range(80))
    docs = [
        [line for start in starts for line in pool[start : start + 4]]
        for starts in starts_by_doc
    ]
    seen, expected = set(), []
    for doc in docs:
        expected.append([line for line in doc if line not in seen])
        seen.update(doc)
    assert collect_kept_lines(strained_spark, docs) == expected


def test_removes_short_lines_only_within_duplicate_block(spark):
    a, b, c, d = make_lines(4, 1)
    docs = [[a, "Yes.", "", b], [c, f"  {a}\r", "Yes.", "", b], [d, "Yes."]]
    assert collect_kept_lines(spark, docs) == [docs[0], [c], docs[2]]


def test_keeps_only_first_occurrence_of_frequent_passage_and_line(spark):
    passage = make_lines(4, 2)
    unique_lines = make_lines(60, 3)
    boilerplate = "This notice stands under very many documents alike."
    docs = [
        [line, *(passage if i % 2 else [boilerplate])]
        for i, line in enumerate(unique_lines)
    ]
    expected = [doc[:1] if i > 1 else doc for i, doc in enumerate(docs)]
    assert collect_kept_lines(spark, docs) == expected


@pytest.mark.parametrize("copies", [50, 5_000])
def test_removes_duplicate_block_regardless_of_document_frequency(spark, copies):
    boilerplate = "This notice stands under very many documents alike."
    docs = [["Thanks.", f"Entry {i}", boilerplate] for i in range(copies)]
    assert collect_kept_lines(spark, docs) == [docs[0], *(doc[:2] for doc in docs[1:])]


def test_removes_duplicate_block_whose_lines_first_appear_separately(spark):
    block = [f"Item {i:02} of the list of things." for i in range(12)]
    texts = [*block, *["\n".join(block)] * 3]
    actual = collect_sorted(remove_copied_blocks(make_documents(spark, texts)))
    assert [row.text for row in actual] == [*texts[:13], "", ""]
    assert [row.copied_from for row in actual[13:]] == [[actual[12].doc_id]] * 2


@pytest.mark.parametrize("min_block_chars", [1, 40, 100])
def test_zero_edits_removes_exactly_the_duplicate_blocks_meeting_min_length(
    strained_spark, min_block_chars
):
    rng = random.Random(0)
    pool = ["", "a" * 4, "b" * 10, "c" * 15, "d" * 25, "e" * 39, "f" * 40]
    docs = [rng.choices(pool, k=rng.randint(1, 25)) for _ in range(300)]
    seen, expected = set(), []
    for doc in docs:
        blocks = {
            (a, b): tuple(doc[a:b]) for a, b in combinations(range(len(doc) + 1), 2)
        }
        duplicate_ranges = (
            range(*span) for span, block in blocks.items() if block in seen
        )
        expected.append(sorted(set().union(*duplicate_ranges)))
        seen.update(
            block for block in blocks.values() if len("".join(block)) >= min_block_chars
        )
    df = make_documents(strained_spark, map("\n".join, docs))
    actual = remove_copied_blocks(df, min_block_chars, max_edit_lines=0)
    assert [row.removed_lines for row in collect_sorted(actual)] == expected
    with_edits = collect_sorted(remove_copied_blocks(df, min_block_chars))
    assert all(
        {*row.removed_lines} >= {*exact} for row, exact in zip(with_edits, expected)
    )


def test_block_spans_long_run_of_blank_lines(spark):
    block = ["a" * 20, *[""] * 50_000, "b" * 20]
    shorter = [block[0], *block[3:]]
    assert collect_kept_lines(spark, [block, shorter, ["Own.", *block]]) == [
        block,
        shorter,
        ["Own."],
    ]


def test_aligns_long_document_without_truncation(spark):
    long_doc = make_lines(20_000, 4)
    unique_lines = make_lines(2, 5)
    docs = [
        long_doc,
        [unique_lines[0], *long_doc[::-1]],
        [*long_doc[-2:], unique_lines[1]],
    ]
    assert collect_kept_lines(spark, docs) == [
        long_doc,
        unique_lines[:1],
        unique_lines[1:],
    ]


def test_edge_case_texts_and_extra_columns_pass_through(spark):
    docs = (
        make_documents(spark, EDGE_CASE_TEXTS)
        .drop("copied_from")
        .withColumn("removed_lines", F.lit("x"))
    )
    actual = remove_copied_blocks(docs)
    assert actual.columns == [*docs.columns, "copied_from"]
    assert collect_sorted(actual) == [
        (*row[:-1], [], []) for row in collect_sorted(docs)
    ]
    assert remove_copied_blocks(make_documents(spark, [])).collect() == []


def test_handles_duplicate_and_null_ids(spark):
    a, b = make_lines(2, 6)
    rows = [(1, a), (1, a), (2, f"{b}\n{a}"), (2, f"{b}\n{a}"), (2, a), (None, a)]
    actual = remove_copied_blocks(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    expected = [(1, a, [], []), (2, b, [1], [1])] * 2 + [
        (2, "", [0], [1]),
        (None, a, [], []),
    ]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_corpus_deduplication_removes_only_seen_lines_and_all_long_duplicates(
    spark, data_dirs
):
    docs = collect_sorted(DOCUMENTS.read(spark, data_dirs["medium"]))
    actual = collect_sorted(jobs.deduplicated_lines(spark, data_dirs["medium"]))
    seen = set()
    for doc, row in zip(docs, actual, strict=True):
        input_lines = doc.text.split("\n")
        kept_lines = [
            line for i, line in enumerate(input_lines) if i not in row.removed_lines
        ]
        assert row.text == "\n".join(kept_lines)
        assert all(input_lines[i].strip() in seen for i in row.removed_lines)
        assert not any(
            len(line.strip()) >= 100 and line.strip() in seen for line in kept_lines
        )
        seen.update(line.strip() for line in input_lines)
