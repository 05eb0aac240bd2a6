"""Order MinHash: locality-sensitive hashing for edit distance (Marçais et al., 2019).

A text is represented as a sequence of code point k-mers, each tagged with its occurrence number so
that repeats are distinct. Each of several random permutations selects its smallest k-mers, which
are then hashed in text order. Two texts therefore match on a hash only if they share both the
selected k-mers and their relative order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from studytrace.llm.texts import map_texts, mix64

_HEX_DIGITS = 8
_MATRIX_CELLS = 1 << 16
# The 64-bit FNV prime, used as an odd multiplier for hashing sequences.
_BASE = np.uint64(0x100000001B3)


def fingerprint(
    text: Column | str = "text",
    k: int = 8,
    kmers_per_hash: int = 2,
    hashes: int = 64,
    seed: int = 0,
) -> Column:
    """Compute the Order MinHash fingerprint of the full text as a hex string.

    The fingerprint has ``hashes`` values of eight hex digits, each covering ``kmers_per_hash``
    k-mers. Identical texts have identical fingerprints, and null is treated as empty text. Texts
    with fewer than ``kmers_per_hash`` k-mers are right-padded.
    """
    if min(k, kmers_per_hash, hashes) < 1:
        raise ValueError("k, picks and hashes must be at least 1.")
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=(hashes, 1), dtype=np.uint32)
        | 1
    )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        kmers_by_text = (
            _hash_kmer_occurrences(text, k, kmers_per_hash)
            for text in texts.to_pylist()
        )
        selected_kmers = np.array(
            [
                _smallest_in_text_order(kmers, multipliers, kmers_per_hash)
                for kmers in kmers_by_text
            ]
        )
        signatures = np.zeros(selected_kmers.shape[:2], np.uint64)
        for index in range(kmers_per_hash):
            signatures = mix64(signatures + selected_kmers[:, :, index])
        return pa.array([row.tobytes().hex() for row in signatures.astype(">u4")])

    return map_texts(lambda: compute_fingerprints, "string", text)


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching hashes (0 to 1), or null if either fingerprint is null."""
    pattern = F.lit(f".{{{_HEX_DIGITS}}}")
    left, right = (
        F.regexp_extract_all(column, pattern, 0) for column in (first, second)
    )
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.try_divide(_HEX_DIGITS * F.array_size(matches), F.length(first))


def _hash_kmer_occurrences(text: str, k: int, min_kmers: int) -> np.ndarray:
    """Hash each k-mer with its occurrence number and return the hashes in text order."""
    n_kmers = max(len(text) - k + 1, min_kmers)
    code_points = np.zeros(n_kmers + k - 1, np.uint64)
    code_points[: len(text)] = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
    kmers = code_points[:n_kmers].copy()
    for offset in range(1, k):
        kmers *= _BASE
        kmers += code_points[offset : offset + n_kmers]

    # Pack the position into the low bits so one sort groups each k-mer's occurrences in text order.
    positions = np.arange(n_kmers, dtype=np.uint64)
    position_bits = n_kmers.bit_length()
    kmers = mix64(kmers)
    sorted_keys = np.sort(kmers << position_bits | positions)
    repeat_indices = 1 + np.flatnonzero(
        (sorted_keys[1:] ^ sorted_keys[:-1]) >> position_bits == 0
    )
    is_run_start = np.diff(repeat_indices, prepend=-1) > 1
    occurrence_numbers = (
        1 + repeat_indices - np.maximum.accumulate(repeat_indices * is_run_start)
    )
    repeat_positions = sorted_keys[repeat_indices] & (1 << position_bits) - 1
    kmers[repeat_positions] = mix64(
        kmers[repeat_positions] + occurrence_numbers.view(np.uint64)
    )
    return kmers


def _smallest_in_text_order(
    kmers: np.ndarray, multipliers: np.ndarray, kmers_per_hash: int
) -> np.ndarray:
    values = kmers.astype(np.uint32)
    positions = np.empty((len(multipliers), kmers_per_hash), np.int64)
    batch_size = max(_MATRIX_CELLS // len(values), 1)
    for start in range(0, len(multipliers), batch_size):
        ranks = multipliers[start : start + batch_size] * values
        rows = np.arange(len(ranks))
        for index in range(kmers_per_hash):
            positions[start : start + batch_size, index] = min_positions = ranks.argmin(
                1
            )
            ranks[rows, min_positions] = 2**32 - 1
    positions.sort(axis=1)
    return kmers[positions]
