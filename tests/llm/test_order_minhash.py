"""Test Order MinHash against its theoretical collision probability."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pytest

from studytrace.llm.order_minhash import fingerprint, fingerprint_similarity
from studytrace.llm.texts import mix64
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents, prose


def compute_similarities(spark, pairs, **options) -> list[float]:
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, a string, b string").coalesce(2)
    similarity = fingerprint_similarity(
        fingerprint("a", **options), fingerprint("b", **options)
    )
    return [value for _, value in collect_sorted(df.select("id", similarity))]


def collision_probability(a: str, b: str, k: int) -> float:
    """Return the fraction of occurrence-indexed k-mer pairs in both texts in the same order."""

    def index_kmers(text: str) -> dict:
        counts, positions = Counter(), {}
        for start in range(len(text) - k + 1):
            kmer = text[start : start + k]
            positions[kmer, counts[kmer]] = start
            counts[kmer] += 1
        return positions

    positions_a = index_kmers(a)
    positions_b = index_kmers(b)
    shared = [positions_b[kmer] for kmer in positions_a if kmer in positions_b]
    return sum(x < y for x, y in combinations(shared, 2)) / comb(
        len(positions_a | positions_b), 2
    )


def test_similarity_estimates_collision_probability(spark):
    rng = random.Random(0)
    text1, text2, text3 = (prose(rng, 40) for _ in range(3))
    pairs = [
        (text1 + text2, text1 + text2),
        (text1 + text2, text2 + text1),
        (text1 + text2, text1 + text3),
        (text1 + text2, text1 + "😀" + text2),
        (text1, text3),
        ("ab" * 100, "ab" * 50),
        ("a" * 60 + "b" * 60, "b" * 60 + "a" * 60),
    ]
    expected = [collision_probability(a, b, 5) for a, b in pairs]
    assert compute_similarities(spark, pairs, k=5, hashes=4096) == pytest.approx(
        expected, abs=0.04
    )


def test_long_text_is_not_truncated(spark):
    rng = random.Random(1)
    prefix, suffix_a, suffix_b = (prose(rng, 100_000) for _ in range(3))
    (similarity,) = compute_similarities(
        spark, [(prefix * 3 + suffix_a, prefix * 3 + suffix_b)]
    )
    assert 0.2 < similarity < 0.8


def test_edge_case_texts_have_distinct_fingerprints(spark):
    actual = collect_sorted(
        make_documents(spark, [*EDGE_CASE_TEXTS, "\0", *EDGE_CASE_TEXTS]).select(
            "doc_id", fingerprint()
        )
    )
    fingerprints = [value for _, value in actual]
    assert {len(value) for value in fingerprints} == {8 * 64}
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[-len(EDGE_CASE_TEXTS) :]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS)
    assert compute_similarities(spark, [(None, ""), ("a", "b")]) == [1.0, 0.0]


def test_handles_empty_table(spark):
    assert make_documents(spark, []).select(fingerprint()).collect() == []


def test_fingerprint_matches_reference(spark):
    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def reference_fingerprint(text: str) -> str:
        counts, kmer_hashes, digest = Counter(), [], ""
        for kmer in (text[start : start + 3] for start in range(len(text) - 2)):
            code = hash64(
                reduce(lambda h, char: h * 0x100000001B3 + ord(char) + 1, kmer, 0)
            )
            kmer_hashes.append(hash64(code + counts[kmer]) if counts[kmer] else code)
            counts[kmer] += 1
        for multiplier in (
            np.random.default_rng(0).integers(2**32, size=5, dtype=np.uint32).tolist()
        ):
            smallest = sorted(
                kmer_hashes, key=lambda code: code * (multiplier | 1) % 2**32
            )[:2]
            first, second = sorted(smallest, key=kmer_hashes.index)
            digest += f"{hash64(hash64(first) + second) % 2**32:08x}"
        return digest

    texts = EDGE_CASE_TEXTS[4:]
    actual = collect_sorted(
        make_documents(spark, texts).select("doc_id", fingerprint(k=3, hashes=5))
    )
    assert [digest for _, digest in actual] == list(map(reference_fingerprint, texts))
