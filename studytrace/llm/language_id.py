"""Word-based language identification with n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A known word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word backs
off to the mean score of its known character n-grams, using the longest length with any match.
Scores are stored as the ``gain`` over a shared floor, the score of a feature unseen in a language.

The model is fitted on all training text and stays distributed in DataFrames. A bounded set of the
most frequent words is shipped to the tasks and covers nearly all of a text. The remaining words
are scored with a join.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.arrays import matrix_to_lists
from studytrace.llm.texts import (
    Tokens,
    split_batches,
    map_texts,
    lengths_to_offsets,
    translate_and_tokenise,
    sanitise_text,
)
from studytrace.sources.outputs import find_latest_run, publish
from studytrace.sources.scratch import materialize, workspace

UNDETERMINED = "und"
# Sanity check: more distinct labels than real languages means the wrong column was passed.
MAX_LANGUAGES = 10_000

# Gains are fixed-point integers (natural logs scaled by 1000), so sums are order-independent.
_SCALE = 1000
# Pseudocount for a feature unseen in a language, relative to the size of the largest language.
_FLOOR_COUNT = 0.5
_LETTER_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_SPARK_HASH_SEED = 42
_TEXT_SUMMARY_SCHEMA = (
    "n_words long, sums array<long>, rest array<struct<word string, n long>>"
)


class LanguageModel(NamedTuple):
    """DataFrames of the ``languages``, indexed by descending size, and their words and n-grams.

    Each feature has a 64-bit hash ``key``, a count ``n`` and a list of ``gains`` with one entry per
    language it occurs in. N-grams also have a ``length``.
    """

    languages: DataFrame
    words: DataFrame
    grams: DataFrame


def fit_languages(
    docs: DataFrame, label_col: str = "lang", max_ngram_length: int = 4
) -> LanguageModel:
    """Fit a model on the word and character n-gram counts of each labelled row's full ``text``.

    Words are lowercased sequences of letters. Duplicate rows are all counted, and a label is
    learned only if its texts contain a word. Other columns are ignored, and empty input produces an
    empty model.
    """
    spark = docs.sparkSession
    lang = F.col(label_col).cast("string").alias("lang")
    labelled = docs.select(lang, sanitise_text("text").alias("text")).dropna()
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    with workspace(spark) as store:
        counts = store(
            partial_counts.groupBy("word", "lang").agg(F.sum("n").alias("n"))
        )
        sizes = (
            counts.groupBy("lang")
            .agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "lang")
        )
        labels = sizes.select("lang").limit(MAX_LANGUAGES + 1).toArrow()
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"{label_col} has over {MAX_LANGUAGES} values.")
        indexed_labels = labels.append_column(
            "language", [np.arange(len(labels), dtype=np.int32)]
        )
        languages = spark.createDataFrame(indexed_labels)
        counts = counts.join(F.broadcast(languages), "lang")

        words = counts.withColumns({"key": F.xxhash64("word"), "length": F.lit(0)})
        all_ngrams = F.concat(
            *(_char_ngrams(length) for length in range(1, max_ngram_length + 1))
        )
        ngrams = counts.withColumn("gram", F.explode(all_ngrams)).groupBy(
            F.xxhash64("gram").alias("key"),
            F.length("gram").alias("length"),
            "language",
        )
        ngrams = store(ngrams.agg(F.sum("n").alias("n")))
        return LanguageModel(
            languages,
            *(materialize(_compute_gains(table)) for table in (words, ngrams)),
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_lookup_size: int = 1 << 21
) -> DataFrame:
    """Classify each row's full ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score ranges from 0 to 1 and increases with the margin over the other languages and with
    text length. Ties go to the language with more training text. Null texts, texts without letters
    and all texts under an empty model get 'und' with score 0. Duplicate rows and rows with null ids
    each get their own result, other columns are ignored, and empty input returns no rows.
    ``max_lookup_size`` caps the number of gains shipped to the tasks and does not affect results.
    """
    labels = [label for label, _ in model.languages.orderBy("language").collect()] or [
        UNDETERMINED
    ]
    keys, gains = _collect_frequent_words(
        model.words, max_lookup_size // len(labels), len(labels)
    )
    summary_col = map_texts(
        lambda: lambda texts: _score_frequent_words(texts, keys, gains),
        _TEXT_SUMMARY_SCHEMA,
        "text",
    )
    summaries = docs.select("doc_id", summary_col.alias("reading")).select(
        "doc_id", "reading.*"
    )
    summaries = materialize(
        summaries.withColumn("row", F.monotonically_increasing_id())
    )
    remaining_scores = _score_remaining_words(
        summaries.select("row", F.inline("rest")), model
    )

    totals = F.transform(
        "sums", lambda subtotal, i: subtotal + F.zeroifnull(F.col("joined")[i])
    )
    max_total = F.col("best")
    temperature = _SCALE * F.sqrt("n_words")
    sum_exp = F.aggregate(
        "totals", F.lit(0.0), lambda acc, x: acc + F.exp((x - max_total) / temperature)
    )
    prediction = F.element_at(
        F.lit(labels), F.array_position("totals", max_total).cast("int")
    )
    is_determined = (F.col("n_words") > 0) & F.lit(labels != [UNDETERMINED])
    return (
        summaries.join(remaining_scores, "row", "left")
        .withColumn("totals", totals)
        .withColumn("best", F.array_max("totals"))
        .select(
            "doc_id",
            F.when(is_determined, prediction)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(is_determined, 1 / sum_exp).otherwise(0.0).alias("score"),
        )
    )


def save_languages(model: LanguageModel, model_dir: str) -> None:
    """Publish the model's tables to ``model_dir``, superseding any previous model there."""
    with publish(model.words.sparkSession, model_dir) as run:
        for name, table in model._asdict().items():
            run.write_table(name, table)


def load_languages(spark: SparkSession, model_dir: str) -> LanguageModel:
    """Load the latest model that ``save_languages`` wrote to ``model_dir``."""
    if run := find_latest_run(spark, model_dir, having="languages"):
        return LanguageModel._make(map(run.read_table, LanguageModel._fields))
    raise FileNotFoundError(f"{model_dir} holds no model of languages.")


def _tokenise(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, keeping combining marks only when they follow a letter."""
    non_letter_pattern = r"[^\pL\pM\x00-\x7F]\pM*|(?:^|[^\pL\pM])\pM+"
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_letter_pattern, " "
    )
    return translate_and_tokenise(normalised, _LETTER_BYTES)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _tokenise(batch["text"])
        langs = batch["lang"].dictionary_encode()
        group_ids, word_counts = _count_words_by_group(
            langs.indices.to_numpy()[words.rows], words.codes, words.vocabulary
        )
        yield word_counts.add_column(0, "lang", langs.dictionary.take(group_ids))


def _count_words_by_group(
    group_ids: np.ndarray, codes: np.ndarray, vocabulary: list[bytes]
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Count words per group. Return sorted group ids and an aligned batch of ``word`` and ``n``."""
    packed_keys, counts = np.unique(
        group_ids.astype(np.int64) << 32 | codes, return_counts=True
    )
    words = pa.array(vocabulary, pa.string()).take(packed_keys & 0xFFFFFFFF)
    return packed_keys >> 32, pa.record_batch({"word": words, "n": counts})


def _char_ngrams(length: int) -> Column:
    """Return the character n-grams of ``word``, space-padded at both ends if ``length`` > 1."""
    word = F.concat(F.lit(" "), "word", F.lit(" ")) if length > 1 else F.col("word")
    return F.regexp_extract_all(word, F.lit(f"(?=(.{{{length}}}))."), 1)


def _compute_gains(counts: DataFrame) -> DataFrame:
    """Compute feature gains, collecting only one total per language and length to the driver."""
    totals = (
        counts.groupBy("length", "language").agg(F.sum("n").alias("total")).toArrow()
    )
    max_totals = totals.group_by("length").aggregate([("total", "max")])
    totals = counts.sparkSession.createDataFrame(
        totals.join(max_totals, "length").combine_chunks()
    )
    gain = F.rint(
        _SCALE * F.log(F.col("n") / F.col("total") * F.col("total_max") / _FLOOR_COUNT)
    )
    gains = F.collect_list(F.struct("language", gain.cast("int").alias("gain"))).alias(
        "gains"
    )
    features = counts.join(F.broadcast(totals), ["length", "language"]).groupBy(
        "key", "length"
    )
    return features.agg(F.sum("n").alias("n"), gains)


def _collect_frequent_words(
    words: DataFrame, max_words: int, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and gain matrix for up to ``max_words`` of the most frequent words.

    The matrix has one row per language and a trailing zero column for lookup misses.
    """
    frequency_bucket = F.floor(4 * F.log2("n"))
    min_bucket, n_words = math.inf, 0
    for bucket, count in sorted(
        words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        n_words += count
        min_bucket = bucket if n_words <= max_words else min_bucket
    entries = (
        words.filter(frequency_bucket >= min_bucket)
        .select("key", F.inline("gains"))
        .toArrow()
    )
    keys, key_indices = np.unique(entries["key"].to_numpy(), return_inverse=True)
    gains = np.zeros((n_languages, len(keys) + 1), np.int32)
    gains[entries["language"].to_numpy(), key_indices] = entries["gain"].to_numpy()
    return keys, gains


def _score_frequent_words(
    texts: pa.Array, keys: np.ndarray, gains: np.ndarray
) -> pa.Array:
    """Return each text's ``n_words``, frequent-word gain ``sums`` and unscored words (``rest``)."""
    words = _tokenise(texts)
    hashes = (
        xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED) for word in words.vocabulary
    )
    batch_keys = np.fromiter(hashes, np.uint64, len(words.vocabulary)).view(np.int64)
    key_indices = np.searchsorted(keys, batch_keys)
    is_rare = key_indices == np.searchsorted(keys, batch_keys, "right")
    key_indices[is_rare] = len(keys)
    n_words = np.bincount(words.rows, minlength=len(texts))
    sums = [
        np.diff(
            lengths_to_offsets(lang_gains[key_indices][words.codes])[
                lengths_to_offsets(n_words)
            ]
        )
        for lang_gains in gains
    ]
    rare_mask = is_rare[words.codes]
    rows, word_counts = _count_words_by_group(
        words.rows[rare_mask], words.codes[rare_mask], words.vocabulary
    )
    remaining = (
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        word_counts.to_struct_array(),
    )
    fields = [
        n_words,
        matrix_to_lists(np.transpose(sums)),
        pa.ListArray.from_arrays(*remaining),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "sums", "rest"])


def _score_remaining_words(word_counts: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum each ``row``'s gains by language into ``joined``, scoring each distinct word once."""
    word_counts = word_counts.withColumn("key", F.xxhash64("word"))
    with workspace(word_counts.sparkSession) as store:
        words = (
            word_counts.select("word").distinct().withColumn("key", F.xxhash64("word"))
        )
        oov_word = F.when(F.isnull("gains"), F.col("word")).alias("word")
        words = store(
            words.join(model.words, "key", "left").select("key", "gains", oov_word)
        )
        backoff_scores = _back_off(
            words.select("key", "word").dropna(), model.grams, store
        )
        scored = reduce(
            DataFrame.union, backoff_scores, words.select("key", F.inline("gains"))
        )
        sums = word_counts.join(store(scored), "key").groupBy("row", "language")
        sums = sums.agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))
        gains_by_language = F.map_from_entries(
            F.collect_list(F.struct("language", "gain"))
        )
        return materialize(sums.groupBy("row").agg(gains_by_language.alias("joined")))


def _back_off(
    oov_words: DataFrame, ngrams: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Yield ``key``, ``language`` and ``gain`` of words scored per n-gram length, longest first."""
    for length in range(ngrams.agg(F.max("length")).first()[0] or 0, 0, -1):
        if oov_words.isEmpty():
            return
        known_ngrams = ngrams.filter(F.col("length") == length).selectExpr(
            "key AS gram", "gains"
        )
        oov_ngrams = oov_words.select(
            "key", F.explode(_char_ngrams(length)).alias("gram")
        )
        matches = oov_ngrams.withColumn("gram", F.xxhash64("gram")).join(
            known_ngrams, "gram"
        )
        # Each matched n-gram has exactly one entry at pos 0, so counting those counts the matches.
        sums = matches.select("key", F.posexplode("gains")).groupBy(
            "key", "col.language"
        )
        sums = sums.agg(
            F.sum("col.gain").alias("gain"), F.count_if(F.col("pos") == 0).alias("n")
        )
        mean_gain = F.expr("int(gain div sum(n) OVER (PARTITION BY key))").alias("gain")
        scored = store(sums.select("key", "language", mean_gain))
        yield scored
        oov_words = store(oov_words.join(scored, "key", "left_anti"))
