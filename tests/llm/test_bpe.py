"""Test byte-pair encoding against tiktoken and check the encode/decode round trip."""

import base64
import hashlib
import random

import pytest
import tiktoken

from studytrace.llm import bpe, jobs
from studytrace.llm.tables import DOCUMENTS
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted, make_documents, prose


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_vocabulary()


def make_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    settings = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def assert_encodes_like_tiktoken(spark, vocabulary, texts):
    encoded = make_documents(spark, texts).select(
        "doc_id", bpe.encode(vocabulary).alias("ids")
    )
    actual = collect_sorted(encoded.withColumn("bytes", bpe.decode(vocabulary)))
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert [row.ids for row in actual] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row.bytes for row in actual] == [(text or "").encode() for text in texts]


def test_edge_case_random_and_long_texts_match_tiktoken(spark, vocabulary):
    rng = random.Random(0)
    alphabet = "aeht'sS  \n\t\r.!=01٣²é中😀  \x1f"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)
    ]
    pieces = [
        "".join(rng.choices("thein", k=n))
        for n in (3, 4, 5, 16, 17, 511, 512, 513, 20_000)
    ]
    long_texts = ["a" * 30_001, " " * 700 + "x", "=" * 999, prose(rng, 500_000)]
    assert_encodes_like_tiktoken(
        spark, vocabulary, EDGE_CASE_TEXTS * 2 + random_texts + pieces + long_texts
    )


def test_pretokenisation_matches_tiktoken_across_code_points(spark, vocabulary):
    # A letter or number is split from the following 's, while a symbol groups with the apostrophe.
    probes = [
        f"{chr(code_point)}'s "
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(probes[start : start + 256]) for start in range(0, len(probes), 256)
    ]
    assert_encodes_like_tiktoken(spark, vocabulary, texts)


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"aa", b"xyz"]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(b"%b %d\n" % (base64.b64encode(t), i) for i, t in enumerate(tokens))
    )
    vocabulary = bpe.load_vocabulary(str(path))
    actual = collect_sorted(
        make_documents(spark, ["aaa", "xyz", "xyzz"]).select(
            "doc_id", bpe.encode(vocabulary)
        )
    )
    assert [ids for _, ids in actual] == [[256, 97], [257], list(b"xyzz")]


def test_handles_batch_of_only_null_and_empty_texts(spark, vocabulary):
    assert_encodes_like_tiktoken(spark, vocabulary, [None, ""])


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_arrays = [None, [0, None], [-1], [10**6], [], [0]]
    encoded = spark.createDataFrame(
        list(enumerate(id_arrays)), "doc_id int, ids array<int>"
    ).coalesce(1)
    actual = collect_sorted(encoded.select("doc_id", bpe.decode(vocabulary)))
    assert [decoded for _, decoded in actual] == [None, None, None, None, b"", b"!"]


def test_handles_empty_input(spark, vocabulary):
    assert (
        jobs.tokenise_documents(make_documents(spark, []), vocabulary).collect() == []
    )


def test_corpus_token_digests_match_tiktoken(spark, data_dirs, vocabulary):
    reference_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc in collect_sorted(DOCUMENTS.read(spark, data_dirs["small"])):
        ids = reference_encode(doc.text)
        ids_text = " ".join(map(str, ids))
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (ids_text, doc.text)
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert collect_sorted(jobs.token_digests(spark, data_dirs["small"])) == expected
