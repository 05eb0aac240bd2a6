"""Handling many texts at once inside a task, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20

BatchFunction = Callable[..., pa.Array]


def sanitise_text(text: Column | str) -> Column:
    """The text as the operators read it: empty for null, and U+FFFD for bytes that aren't UTF-8."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def batch_ranges(
    sizes: np.ndarray, limit: int = BATCH_BYTES
) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges, none larger than ``limit`` plus its last row."""
    batch = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise([*np.flatnonzero(np.diff(batch, prepend=-1)).tolist(), len(sizes)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows again, in batches whose ``text`` is of bounded size."""
    for batch in batches:
        for start, end in batch_ranges(pc.binary_length(batch["text"]).to_numpy()):
            yield batch[start:end]


def map_texts(
    prepare: Callable[[], BatchFunction],
    returns: str,
    text: Column | str,
    *others: Column
) -> Column:
    """A column computed from batches of whole texts and the same rows of ``others``.

    Each task calls ``prepare`` once, for the function that turns a batch into its results.
    """

    def mapped(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            texts, *rest = batch.flatten()
            for start, end in batch_ranges(pc.binary_length(texts).to_numpy()):
                yield compute(*(column[start:end] for column in (texts, *rest)))

    return F.arrow_udf(mapped, returns)(F.struct(sanitise_text(text), *others))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit integers: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Tokens(NamedTuple):
    """The tokens of a batch in text order: the row of each, and its place in ``vocabulary``."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: list[bytes]

    def hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each token."""
        distinct = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.codes]


def lists_to_tokens(lists: pa.ListArray) -> Tokens:
    """The non-empty strings of each list."""
    strings = lists.flatten()
    filled = pc.binary_length(strings).to_numpy() > 0
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[filled]
    encoded = strings.filter(filled).cast(pa.large_binary()).dictionary_encode()
    return Tokens(
        rows, encoded.indices.to_numpy(), encoded.dictionary.to_numpy(False).tolist()
    )


def tokenise_words(texts: pa.Array) -> Tokens:
    """The lower-cased runs of characters between ASCII white space."""
    return lists_to_tokens(pc.ascii_split_whitespace(pc.utf8_lower(texts)))


def translate_and_tokenise(texts: pa.Array, table: bytes) -> Tokens:
    """The runs between ASCII white space, once each byte is replaced by its entry in the table."""
    changed = [
        text.translate(table) for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]
    return lists_to_tokens(
        pc.ascii_split_whitespace(pa.array(changed, pa.large_string()))
    )
