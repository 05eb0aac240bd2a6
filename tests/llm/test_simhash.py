"""Test SimHash and vantage-point tree search against brute-force implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from studytrace.llm import jobs
from studytrace.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from studytrace.llm.tables import DOCUMENTS
from studytrace.llm.vantage_trees import find_close_pairs, find_spanning_edges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    prose,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def all_close_pairs(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    unsigned = values.view(np.uint64)
    is_close = np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_bits
    return list(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def reference_component_labels(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def expected_groups(texts: dict) -> list[tuple]:
    ids = list(texts)
    fingerprints = [reference_simhash(text) for text in texts.values()]
    edges = [
        (ids[a], ids[b])
        for a, b in all_close_pairs(np.array(fingerprints, np.uint64), 3)
    ]
    labels = reference_component_labels(ids, edges)
    return sorted(
        (doc_id, f"{bits:016x}", labels[doc_id])
        for doc_id, bits in zip(ids, fingerprints)
    )


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    """Return random hashes, near neighbours, a dense cluster and a chain. Many share high bits."""
    rng = random.Random(0)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    hashes = [rng.getrandbits(64) for _ in range(1500)] + [
        rng.getrandbits(14) for _ in range(800)
    ]
    hashes += [flip_bits(value, rng.randint(1, 6)) for value in hashes]
    hashes += [flip_bits(hashes[0], rng.randint(1, 3)) for _ in range(800)]
    for _ in range(300):
        hashes.append(flip_bits(hashes[-1], 3))
    return np.unique(np.array(hashes, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("max_bits", "shard_rows"), [(3, 300), (3, 50_000), (1, 300), (4, 1000)]
)
def test_close_pairs_match_brute_force(spark, values, max_bits, shard_rows):
    actual = find_close_pairs(
        spark.createDataFrame(pa.table({"v": values})), max_bits, shard_rows
    )
    expected = [(values[a], values[b]) for a, b in all_close_pairs(values, max_bits)]
    assert sorted(actual.collect()) == expected


def test_spanning_edges_preserve_components_with_fewer_rows(spark, values):
    edges = find_spanning_edges(
        spark.createDataFrame(pa.table({"v": values})), 3, 1000
    ).collect()
    pairs = [(values[a], values[b]) for a, b in all_close_pairs(values, 3)]
    assert reference_component_labels(values, edges) == reference_component_labels(
        values, pairs
    )
    assert len(edges) < len(pairs)


def test_groups_match_reference_for_edge_case_long_and_edited_texts(strained_spark):
    rng = random.Random(1)
    words, revisions = prose(rng, 500).split(), []
    for _ in range(40):
        words[rng.randrange(500)] = prose(rng, 1)
        revisions.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *rng.sample(revisions, 40),
        *[prose(rng, 30)] * 30,
        prose(rng, 70_000),
    ]
    actual = find_near_duplicate_groups(make_documents(strained_spark, texts))
    assert collect_sorted(actual) == expected_groups(dict(enumerate(texts)))


def test_dedup_keeps_one_document_per_group(spark):
    docs = make_documents(spark, ["A b c d", "other text", "a  B c\nd", None, ""])
    assert collect_sorted(drop_near_duplicates(docs)) == [
        collect_sorted(docs)[doc_id] for doc_id in (0, 1, 3)
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_dedup_keeps_one_row_per_group_with_duplicate_or_null_ids(request, session):
    expected = [
        (1, "a b"),
        (2, "c d"),
        (2, "e f"),
        (3, None),
        (None, "g h"),
        (None, "i j"),
    ]
    duplicates = [(1, "a b")] * 9 + [
        (2, "A b"),
        (3, None),
        (4, ""),
        (None, "c d"),
        (None, "g h"),
    ]
    df = request.getfixturevalue(session).createDataFrame(
        duplicates + expected, ["doc_id", "text"]
    )
    docs = with_clashing_columns(df)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_grouping_handles_duplicate_rows_null_ids_and_empty_table(spark):
    rows = [(5, "x y"), (5, "x y"), (None, "x y"), (7, "z")]
    actual = find_near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert [row.component_id for row in collect_sorted(actual)] == [5, 5, 7, 5]
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_near_duplicates_job_matches_reference(spark, data_dirs):
    texts = dict(
        DOCUMENTS.read(spark, data_dirs["small"]).select("doc_id", "text").collect()
    )
    assert collect_sorted(
        jobs.near_duplicates(spark, data_dirs["small"])
    ) == expected_groups(texts)
