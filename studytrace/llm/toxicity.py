"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. A window that compresses
better with the toxic dictionary is evidence of toxicity, and logistic calibration converts the
number of windows that pass each threshold into a probability.

Most of a toxic document is ordinary text, and in a long window chance matches on that text outweigh
the few bytes saved on an insult. Each window is therefore a single space-padded word, and the toxic
dictionary is trained only on the windows that distinguish toxic documents.
"""

import math
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame

from studytrace.llm.samples import Sample, collect_labelled_sample
from studytrace.llm.texts import Tokens, map_texts, lengths_to_offsets, lists_to_tokens

# Longer words, as in scripts without spaces, are covered by overlapping windows of this size.
WINDOW_BYTES = 32
# A text is scored on its most toxic passage of this many words, so clean text can't dilute abuse.
PASSAGE_WORDS = 256

# (min bytes saved, max compressed size) pairs. A window passes if the toxic dictionary saves at
# least that many bytes over the ordinary one and compresses the window to at most that size.
_THRESHOLDS = [(saved, size) for saved in (1, 2, 3, 4, 6) for size in (3, 6, math.inf)]
# Zstandard stores very short inputs uncompressed. This padding forces it to search for matches.
_FILLER = b"\x01" * 48
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_STEM_BYTES = range(5, 12)
_MIN_STEM_LIFT = 8
_MIN_STEM_EVIDENCE = 10
_FOLDS = 3
_SEGMENT_BYTES = 256
_MIN_SAMPLES = 32


class ToxicityModel(NamedTuple):
    """The toxic and ordinary compression dictionaries and the logistic calibration weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_docs: int = 10_000,
    max_bytes: int = 12 << 20,
    dictionary_bytes: int = 64 << 10,
) -> ToxicityModel:
    """Train on a sample of at most ``max_docs`` labelled documents and ``max_bytes`` of text.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and the 0/1 ``label``.
    Other columns and null labels are ignored, and duplicate texts count once. If there are no toxic
    examples (e.g. the tables are empty), the model classifies nothing as toxic.
    """
    return _fit(
        collect_labelled_sample(docs, labels, label, max_docs, max_bytes),
        dictionary_bytes,
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text of any length contains a toxic passage.

    Identical texts get the same score. Null and empty texts score as texts with no toxic windows.
    """

    def make_batch_fn() -> Callable[[pa.Array], pa.Array]:
        score_word = _make_window_scorer(
            model.toxic_dictionary, model.ordinary_dictionary
        )
        return lambda texts: pa.array(
            _sigmoid((_extract_features(texts, score_word) * model.weights).sum(1))
        )

    return map_texts(make_batch_fn, "double", text)


def _fit(sample: Sample, dictionary_bytes: int) -> ToxicityModel:
    """Train the dictionaries and fit the calibration weights on out-of-fold features."""
    keep_mask = ~_find_toxic_duplicates(sample)
    texts = sample.texts.filter(keep_mask)
    labels = sample.labels[keep_mask]
    train = _make_dictionary_trainer(texts, labels, dictionary_bytes)
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    features = np.zeros((len(texts), 2 * len(_THRESHOLDS) + 1))
    for fold in np.unique(folds):
        held_out = folds == fold
        features[held_out] = _extract_features(
            texts.filter(held_out), _make_window_scorer(*train(~held_out))
        )
    weights = _calibrate(features, labels, sample.weights[keep_mask])
    return ToxicityModel(*train(np.ones(len(texts), bool)), weights)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [text.translate(_PUNCTUATION_TO_SPACE) for text in lowered]


def _tokenise(texts: pa.Array) -> Tokens:
    return lists_to_tokens(
        pc.ascii_split_whitespace(pa.array(_normalise_texts(texts), pa.large_string()))
    )


def _find_toxic_duplicates(sample: Sample) -> np.ndarray:
    """Flag near-duplicates of earlier toxic rows, which would make their rare words look toxic."""
    is_duplicate = np.zeros(len(sample.labels), bool)
    seen = set()
    toxic_rows = np.flatnonzero(sample.labels)
    for row, text in zip(toxic_rows, _normalise_texts(sample.texts.take(toxic_rows))):
        words = text.split()
        shingles = list(map(hash, zip(words, words[1:], words[2:], words[3:])))
        is_duplicate[row] = 2 * sum(map(seen.__contains__, shingles)) > len(shingles)
        seen.update(shingles)
    return is_duplicate


def _make_dictionary_trainer(
    texts: pa.Array, labels: np.ndarray, size: int
) -> Callable[[np.ndarray], tuple[bytes, bytes]]:
    """Return a function that trains both dictionaries on the texts selected by a boolean mask.

    The toxic dictionary is trained on the discriminative words of the toxic texts. The ordinary one
    is trained on the ordinary texts as a whole and on their false positives (words that the toxic
    dictionary also compresses), so that those words save no bytes.
    """
    tokens = _tokenise(texts)
    windows = pa.array([b" %b " % word for word in tokens.vocabulary], pa.binary())
    stems = [
        pc.binary_slice(windows, 0, length).dictionary_encode()
        for length in _STEM_BYTES
    ]
    stems = [stem.indices.to_numpy() for stem in stems]
    word_doc_keys, _ = np.unique(
        tokens.codes.astype(np.int64) * len(texts) + tokens.rows, return_counts=True
    )
    codes, rows = np.divmod(word_doc_keys, max(len(texts), 1))

    def build_samples(text_mask: np.ndarray, word_mask: np.ndarray) -> list[bytes]:
        """Return the selected texts, each reduced to the selected words."""
        token_mask = text_mask[tokens.rows] & word_mask[tokens.codes]
        offsets = lengths_to_offsets(
            np.unique(tokens.rows[token_mask], return_counts=True)[1]
        )
        windows_by_text = pa.ListArray.from_arrays(
            offsets, windows.take(tokens.codes[token_mask])
        )
        return pc.binary_join(windows_by_text, b"").to_pylist()

    def train(train_mask: np.ndarray) -> tuple[bytes, bytes]:
        is_ordinary, is_toxic = (train_mask & (labels == label) for label in (0, 1))
        ordinary_counts = np.bincount(codes[is_ordinary[rows]], minlength=len(windows))
        toxic_counts = np.bincount(codes[is_toxic[rows]], minlength=len(windows))
        has_toxic_stem = np.any(
            [
                _flag_toxic_stems(stem, toxic_counts, ordinary_counts)[stem]
                for stem in stems
            ],
            axis=0,
        )
        toxic_dictionary = _train_dictionary(
            build_samples(is_toxic, has_toxic_stem), size
        )
        toxic_size = _make_compressed_size_fn(toxic_dictionary)
        is_compressible = np.array(
            [toxic_size(window) < len(window) for window in windows.to_numpy(False)],
            bool,
        )
        base_dictionary = _train_dictionary(
            build_samples(is_ordinary, ~has_toxic_stem), size // 2
        )
        false_positive_dictionary = _train_dictionary(
            build_samples(is_ordinary, ~has_toxic_stem & is_compressible), size // 2
        )
        return toxic_dictionary, base_dictionary + false_positive_dictionary

    return train


def _flag_toxic_stems(
    stems: np.ndarray, toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Flag word prefixes that are far more common in toxic documents by a likelihood-ratio test."""
    base_rate = (toxic_counts.sum() + 1) / (
        toxic_counts.sum() + ordinary_counts.sum() + 2
    )
    n_toxic = np.bincount(stems, toxic_counts)
    n_ordinary = np.bincount(stems, ordinary_counts)
    total = np.maximum(n_toxic + n_ordinary, 1)
    log_likelihood_ratio = n_toxic * np.log(np.maximum(n_toxic, 1) / total / base_rate)
    log_likelihood_ratio += n_ordinary * np.log(
        np.maximum(n_ordinary, 1) / total / (1 - base_rate)
    )
    has_min_lift = n_toxic * (1 - base_rate) >= _MIN_STEM_LIFT * n_ordinary * base_rate
    return has_min_lift & (log_likelihood_ratio >= _MIN_STEM_EVIDENCE)


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer."""
    if not samples:
        return b""
    repeated = samples * math.ceil(_MIN_SAMPLES / len(samples))
    trained = zstandard.train_dictionary(
        size, repeated, k=_SEGMENT_BYTES, d=6, split_point=1.0
    )
    return trained.as_bytes()


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that measures a window's compressed size with ``dictionary``.

    The dictionary is loaded as raw content so that both dictionaries encode lengths the same way.
    """
    params = zstandard.ZstdCompressionParameters.from_level(
        6,
        source_size=256,
        dict_size=len(dictionary),
        min_match=5,
        write_content_size=False,
    )
    raw_dict = zstandard.ZstdCompressionDict(
        bytes(8) + dictionary + bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    raw_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=params
    ).compress
    overhead = len(compress(_FILLER))
    return lambda window: len(compress(window + _FILLER)) - overhead


def _make_window_scorer(
    toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> Callable[[bytes], tuple[int, int]]:
    """Return a function that scores a word's most toxic window.

    The score is the bytes saved by the toxic dictionary and the compressed size it achieves.
    """
    toxic_size = _make_compressed_size_fn(toxic_dictionary)
    ordinary_size = _make_compressed_size_fn(ordinary_dictionary)

    @lru_cache(maxsize=1 << 18)
    def score_window(window: bytes) -> tuple[int, int]:
        size = toxic_size(window)
        return (ordinary_size(window) - size if size < len(window) else 0), size

    def score_word(word: bytes) -> tuple[int, int]:
        padded, stride = b" %b " % word, WINDOW_BYTES // 2
        if len(padded) <= WINDOW_BYTES:
            return score_window(padded)
        starts = range(0, len(padded) - stride, stride)
        return max(
            score_window(padded[start : start + WINDOW_BYTES]) for start in starts
        )

    return score_word


def _extract_features(
    texts: pa.Array, score_word: Callable[[bytes], tuple[int, int]]
) -> np.ndarray:
    """Build a feature matrix with one row per text and a trailing intercept column.

    For each threshold, the features are the maximum number of passing windows in any one passage,
    as a count and as a fraction of the passage, both log-scaled.
    """
    tokens = _tokenise(texts)
    bytes_saved, sizes = (
        np.array(list(map(score_word, tokens.vocabulary))).reshape(-1, 2).T
    )
    is_repeat = (np.diff(tokens.codes, prepend=-1) == 0) & (
        np.diff(tokens.rows, prepend=-1) == 0
    )
    candidates = np.flatnonzero((bytes_saved > 0)[tokens.codes] & ~is_repeat)
    rows = tokens.rows[candidates]
    codes = tokens.codes[candidates]
    # Leave a passage-length gap between texts so that no passage spans two of them.
    positions = candidates + rows * PASSAGE_WORDS
    max_counts = np.zeros((len(_THRESHOLDS), len(texts)))
    for counts, (min_saved, max_size) in zip(max_counts, _THRESHOLDS):
        passed = (bytes_saved[codes] >= min_saved) & (sizes[codes] <= max_size)
        ends = np.searchsorted(positions[passed], positions[passed] + PASSAGE_WORDS)
        np.maximum.at(counts, rows[passed], ends - np.arange(len(ends)))
    lengths = np.bincount(tokens.rows, minlength=len(texts)).clip(1, PASSAGE_WORDS)
    return np.column_stack(
        [
            *np.log1p(max_counts),
            *np.log1p(32 * max_counts / lengths),
            np.ones(len(texts)),
        ]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression by coordinate descent.

    All weights except the intercept are constrained to be non-negative, so additional toxic windows
    can never lower a score.
    """
    prior = np.append(np.zeros(features.shape[1] - 1), -3.0)
    lower_bounds = np.append(prior[:-1], -np.inf)
    weights, logits = prior.copy(), features @ prior
    sample_weights = sample_weights / sample_weights.min(initial=np.inf)
    for _ in range(100):
        for index, values in enumerate(np.ascontiguousarray(features.T)):
            scores = _sigmoid(logits)
            gradient = (
                (sample_weights * (scores - labels)) @ values
                + weights[index]
                - prior[index]
            )
            hessian = (sample_weights * scores * (1 - scores)) @ values**2 + 1
            step = max(
                np.clip(-gradient / hessian, -0.5, 0.5),
                lower_bounds[index] - weights[index],
            )
            weights[index] += step
            logits += step * values
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
