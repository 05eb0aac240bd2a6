"""Vectorised byte-level byte-pair encoding (BPE) and decoding.

Texts are pre-tokenised into pieces. The distinct pieces in a batch are bucketed by length, with one
padded matrix per bucket. On each iteration, every row merges its leftmost lowest-rank pair and is
compacted, and rows with no remaining merges are removed from the matrix.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from studytrace.llm.texts import (
    BatchFunction,
    batch_ranges,
    map_texts,
    lengths_to_offsets,
)

# Pre-tokenisation pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Code points that became letters or numbers after Unicode 16, the version tiktoken uses to split.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHARACTER = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _RECENT_CODE_POINTS) + "]"
)

# Merging a row is quadratic in its width, so longer pieces are merged with a heap instead.
_PADDED_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256, 512)
# Used for padding, and as the rank of a pair that cannot be merged.
_SENTINEL_ID = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """A linear-probing hash table mapping a token id pair to its merged id (also its rank)."""

    def __init__(self, merges: np.ndarray):
        self.bits = (4 * len(merges) + 1).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _SENTINEL_ID, np.int32)
        keys, slots = self._locate(merges[:, 0], merges[:, 1])
        for key, slot, merged_id in zip(
            keys.tolist(), slots.tolist(), merges[:, 2].tolist()
        ):
            while self.keys[slot] >= 0:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.merged[slot] = key, merged_id

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        return keys, (keys.view(np.uint64) * _GOLDEN_RATIO >> 64 - self.bits).view(
            np.int64
        )

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self.keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self.keys)
        return self.merged[slots].reshape(left.shape)


class Vocabulary(NamedTuple):
    """Token bytes indexed by id, the merge table and the pre-tokenisation pattern."""

    tokens: list[bytes | None]
    pairs: PairTable
    pattern: str


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file with one base64-encoded token and its rank per line.

    Defaults to ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``. The file is read only on the driver.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
    ) as rank_file:
        fields = filter(None, map(bytes.split, rank_file))
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
    return Vocabulary(
        tokens, PairTable(np.array(merges, np.int32).reshape(-1, 3)), pattern
    )


def encode(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode text as token ids, without truncation or special tokens.

    Null and empty texts return an empty array. Encoding is deterministic.
    """
    return map_texts(lambda: _make_encoder(vocabulary), "array<int>", text)


def decode(vocabulary: Vocabulary, ids: Column | str = "ids") -> Column:
    """Decode token ids to bytes. Returns null if the array is null or any id is null or unknown."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _make_decoder(vocabulary)
        for batch in batches:
            for start, end in batch_ranges(
                batch.value_lengths().fill_null(0).to_numpy()
            ):
                yield decode_batch(batch[start:end])

    return decode_batches(ids)


def round_trip(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode and decode text, returning a struct of the token ``ids`` and the ``decoded`` bytes.

    Equivalent to chaining ``encode`` and ``decode``, but avoids a second Python process per task.
    """

    def make_batch_function() -> BatchFunction:
        encode_batch = _make_encoder(vocabulary)
        decode_batch = _make_decoder(vocabulary)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "decoded"]
            )

        return round_trip_batch

    return map_texts(make_batch_function, "ids array<int>, decoded binary", text)


def _make_decoder(vocabulary: Vocabulary) -> BatchFunction:
    tokens = pa.array([*vocabulary.tokens, None], pa.binary())

    def decode_batch(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(tokens)), flat_ids, len(tokens) - 1
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens.take(token_indices), mask=ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    return decode_batch


def _make_encoder(vocabulary: Vocabulary) -> BatchFunction:
    tokens = pa.array(vocabulary.tokens, pa.binary())
    byte_ids = pc.index_in([bytes([byte]) for byte in range(256)], tokens).to_numpy()

    def encode_batch(texts: pa.Array) -> pa.Array:
        pieces = _pretokenise(texts, vocabulary.pattern)
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        piece_ids = _encode_pieces(
            dict_encoded.dictionary, tokens, byte_ids, vocabulary.pairs
        )
        ordered_ids = piece_ids.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(pieces.offsets), ordered_ids.values
        )

    return encode_batch


def _pretokenise(texts: pa.Array, pattern: str) -> pa.ListArray:
    """Split each text into pattern matches, treating any ``_RECENT_CHARACTER`` as a symbol."""
    compiled = regex.compile(pattern)

    def split_text(text: str, has_recent: bool) -> list[str]:
        if not has_recent:
            return compiled.findall(text)
        masked = pc.replace_substring_regex(text, _RECENT_CHARACTER, "\ufffd").as_py()
        return [
            text[match.start() : match.end()] for match in compiled.finditer(masked)
        ]

    has_recent_flags = pc.match_substring_regex(texts, _RECENT_CHARACTER).to_pylist()
    return pa.array(
        map(split_text, texts.to_pylist(), has_recent_flags), pa.list_(pa.string())
    )


def _encode_pieces(
    pieces: pa.Array, tokens: pa.Array, byte_ids: np.ndarray, pairs: PairTable
) -> pa.ListArray:
    """Encode each piece in place, padding its ids to its byte length, then strip all padding."""
    lengths = pc.binary_length(pieces).to_numpy()
    offsets = lengths_to_offsets(lengths)
    ids = byte_ids[np.frombuffer(b"".join(pieces.to_numpy(False)), np.uint8)]
    exact_match_ids = pc.index_in(pieces, tokens).fill_null(_SENTINEL_ID).to_numpy()
    is_token = (exact_match_ids != _SENTINEL_ID) & (lengths > 0)
    ids[np.repeat(is_token, lengths)] = _SENTINEL_ID
    ids[offsets[:-1][is_token]] = exact_match_ids[is_token]

    buckets = np.where(is_token, -1, np.searchsorted(_PADDED_WIDTHS, lengths))
    for bucket, width in enumerate(_PADDED_WIDTHS):
        piece_indices = np.flatnonzero(buckets == bucket)
        mask = np.arange(width) < lengths[piece_indices, None]
        positions = (offsets[piece_indices, None] + np.arange(width))[mask]
        matrix = np.full(mask.shape, _SENTINEL_ID, np.int32)
        matrix[mask] = ids[positions]
        ids[positions] = _merge_rows(matrix, pairs)[mask]
    for piece_index in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
        positions = slice(offsets[piece_index], offsets[piece_index + 1])
        ids[positions] = _merge_long_piece(ids[positions], pairs)

    is_valid = ids != _SENTINEL_ID
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid)[offsets], ids[is_valid]
    )


def _merge_rows(matrix: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Apply BPE merges to each row. ``ranks`` holds the merge rank of each id with the next."""
    result = np.full_like(matrix, _SENTINEL_ID)
    source_rows = np.arange(len(matrix))
    # Pad one column on each side so that every id has two neighbours.
    matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_SENTINEL_ID)
    ranks = pairs.look_up(matrix, np.roll(matrix, -1, axis=1))
    while len(matrix):
        positions = ranks.argmin(1)
        merged_ids = ranks[np.arange(len(matrix)), positions]
        is_active = merged_ids != _SENTINEL_ID
        result[source_rows[~is_active], : matrix.shape[1] - 2] = matrix[
            ~is_active, 1:-1
        ]

        keep_mask = is_active[:, None] & (
            np.arange(matrix.shape[1]) != positions[:, None] + 1
        )
        matrix, ranks = (
            array[keep_mask].reshape(-1, keep_mask.shape[1] - 1)
            for array in (matrix, ranks)
        )
        source_rows = source_rows[is_active]
        positions = positions[is_active]
        merged_ids = merged_ids[is_active]
        rows = np.arange(len(matrix))
        matrix[rows, positions] = merged_ids
        ranks[rows, positions - 1] = pairs.look_up(
            matrix[rows, positions - 1], merged_ids
        )
        ranks[rows, positions] = pairs.look_up(merged_ids, matrix[rows, positions + 1])
    return result


def _merge_long_piece(byte_ids: np.ndarray, pairs: PairTable) -> list[int]:
    """Merge in the same order as ``_merge_rows``, using a heap and linked list. Gaps are padded."""
    ids = [*byte_ids.tolist(), _SENTINEL_ID]
    rank_cache = {}
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))
    ranks = [
        *pairs.look_up(byte_ids[:-1], byte_ids[1:]).tolist(),
        _SENTINEL_ID,
        _SENTINEL_ID,
    ]
    heap = sorted(
        rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _SENTINEL_ID
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), 1 << 32)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        ids[pos], ids[right], ranks[right] = rank, _SENTINEL_ID, _SENTINEL_ID
        next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
        for left in (prev_pos[pos], pos) if pos else (pos,):
            pair = ids[left], ids[next_pos[left]]
            if pair not in rank_cache:
                rank_cache[pair] = pairs.look_up(*np.array(pair)[:, None]).item()
            ranks[left] = rank_cache[pair]
            if ranks[left] != _SENTINEL_ID:
                heapq.heappush(heap, ranks[left] << 32 | left)
    return ids[:-1]
