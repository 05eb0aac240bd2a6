"""Near-duplicate detection using SimHash (Charikar, 2002).

Each bit of the 64-bit fingerprint is a majority vote over the text's shingle hashes, so similar
texts have a small Hamming distance. Fingerprints are deduplicated before comparison, and
``vantage_trees`` finds all close pairs among the distinct values.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.llm.texts import map_texts
from studytrace.llm.vantage_trees import find_spanning_edges
from studytrace.operators.components import connected_components
from studytrace.sources.scratch import materialize

# The largest batch whose per-bit counts cannot overflow a uint16 sum.
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(
    text: Column | str = "text", shingle_words: int = 3, seed: int = 42
) -> Column:
    """Compute the SimHash fingerprint as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting repeats.
    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null texts and texts with no words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        bits = [
            _majority_bits(text.lower().split(), shingle_words, seed)
            for text in encoded
        ]
        return pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())

    return map_texts(lambda: compute_fingerprints, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, shard_rows: int = 50_000
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` of ``text`` and ``component_id`` for each row.

    Documents are connected if their fingerprints are within Hamming distance ``max_bits``. Each
    connected component is identified by its smallest non-null id. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are preserved, texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("bits"))
    )
    groups = _find_group_representatives(
        fingerprints, "doc_id", max_bits, shard_rows
    ).toDF("bits", "component_id")
    hex_fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return fingerprints.join(groups, "bits").select(
        "doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, shard_rows: int = 50_000
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with null ids ordered last. Different texts that share an
    id are treated as separate documents. Ties on both id and text are broken arbitrarily.
    """
    doc_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    bits = simhash("text", shingle_words).alias("bits")
    fingerprints = materialize(docs.select(doc_key.alias("identity"), bits))
    grouped = fingerprints.join(
        _find_group_representatives(fingerprints, "identity", max_bits, shard_rows),
        "bits",
    )
    representatives = materialize(
        grouped.filter(F.col("identity") == F.col("first")).groupBy("first").count()
    )

    def select_matching_docs(keys: DataFrame) -> DataFrame:
        return docs.join(keys, doc_key == keys["first"], "left_semi")

    # Deduplicate only the rows with repeated keys to avoid shuffling all other texts.
    deduplicated = select_matching_docs(
        materialize(representatives.filter("count > 1"))
    ).dropDuplicates(["doc_id", "text"])
    return select_matching_docs(representatives.filter("count = 1")).union(deduplicated)


def _find_group_representatives(
    fingerprints: DataFrame, order_column: str, max_bits: int, shard_rows: int
) -> DataFrame:
    """Map each distinct ``bits`` value to its group's minimum ``order_column``, as ``first``."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("bits").agg(F.min(order_column).alias("of_copies"))
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("bits"), max_bits, shard_rows
    )
    components = connected_components(edges).toDF("bits", "label")
    representatives = (
        components.join(distinct_fingerprints, "bits")
        .groupBy("label")
        .agg(F.min("of_copies").alias("of_group"))
    )
    assignments = components.join(materialize(representatives), "label")
    representative = F.coalesce("of_group", "of_copies").alias("first")
    return materialize(
        distinct_fingerprints.join(assignments, "bits", "left").select(
            "bits", representative
        )
    )


def _majority_bits(words: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
