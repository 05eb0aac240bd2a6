"""Test language identification against a pure-Python reference and on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from studytrace.llm import jobs
from studytrace.llm.language_id import fit_languages, identify_languages
from studytrace.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    make_documents,
    with_clashing_columns,
)

# Synthetic languages with overlapping syllable sets.
LANGUAGES = {
    "aa": SYLLABLES[:9],
    "bb": SYLLABLES[5:14],
    "cc": [*SYLLABLES[11:], "日", "𠀀"],
}


def make_text(rng: random.Random, lang: str, n_words: int) -> str:
    words = (
        "".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return rng.choice([" ", ", ", "—", " 12 "]).join(words).title()


def features(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_language_predictions(
    training: list[tuple], texts: list
) -> list[tuple[str, float]]:
    def count_words(text: str | None) -> Counter:
        return Counter(
            regex.findall(r"\pL[\pL\pM]*", "".join(c.lower()[0] for c in text or ""))
        )

    counts = defaultdict(Counter)
    totals = defaultdict(Counter)
    for text, lang in training:
        for word, n in count_words(text if lang else "").items():
            for length in range(5):
                for feature in features(word, length):
                    counts[length, feature][lang] += n
                    totals[length][lang] += n

    def score_word(word: str, lang: str) -> int:
        for length in (0, 4, 3, 2, 1):
            keys = ((length, feature) for feature in features(word, length))
            matched_counts = [counts[key][lang] for key in keys if key in counts]
            scale = 2 * max(totals[length].values()) / totals[length][lang]
            if matched_counts:
                return sum(
                    round(1000 * math.log(n * scale)) for n in matched_counts if n
                ) // len(matched_counts)
        return 0

    results = []
    langs = [lang for lang, _ in totals[0].most_common()]
    for word_counts in map(count_words, texts):
        scores = {
            lang: sum(n * score_word(word, lang) for word, n in word_counts.items())
            for lang in langs
        }
        best_lang, temperature = max(scores, key=scores.get), 1000 * math.sqrt(
            word_counts.total() or 1
        )
        normaliser = sum(
            math.exp((score - scores[best_lang]) / temperature)
            for score in scores.values()
        )
        results.append(
            (best_lang, pytest.approx(1 / normaliser)) if word_counts else ("und", 0)
        )
    return results


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    texts = [
        (make_text(rng, lang, 40), lang)
        for lang in ["aa", "bb", "cc", "bb", "cc", "bb"] * 8
    ]
    return [
        *texts,
        texts[0],
        (None, "aa"),
        ("123", "digits"),
        ("quite unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(strained_spark, training):
    docs = strained_spark.createDataFrame(training, "text string, lang string")
    return fit_languages(with_clashing_columns(docs))


@pytest.mark.parametrize("sent_gains", [0, 600])
def test_predictions_match_reference_regardless_of_lookup_strategy(
    strained_spark, training, model, sent_gains
):
    rng = random.Random(1)
    texts = [make_text(rng, lang, rng.randint(1, 9)) for lang in [*LANGUAGES] * 20]
    # Unseen words that back off to ever shorter n-grams, a tie, and marks with no base letter.
    texts += ["xbacex", "xbacx", "xbax", "xñx", "x𠀀x", "xyx", "́ ❤️ 5́", "zé"]
    texts += [*EDGE_CASE_TEXTS, "ba " * 400_000 + "ñi " * 600_000, "bace" * 20_000]
    actual = collect_sorted(
        identify_languages(make_documents(strained_spark, texts), model, sent_gains)
    )
    assert [row[1:] for row in actual] == reference_language_predictions(
        training, texts
    )


def test_predicts_each_row_with_duplicate_or_null_id(strained_spark, model):
    rows = [
        (1, "bace", "aa"),
        (1, "bace", "aa"),
        (1, "zéñi", "cc"),
        (None, "wazéwazéwa", "cc"),
    ]
    docs = strained_spark.createDataFrame(
        rows, "doc_id long, text string, lang_pred string"
    )
    actual = identify_languages(docs, model).collect()
    assert Counter(row[:2] for row in actual) == Counter(row[::2] for row in rows)


def test_handles_empty_input(spark):
    empty_docs = make_documents(spark, []).withColumn("lang", F.lit("aa"))
    model = fit_languages(empty_docs)
    assert identify_languages(empty_docs, model).collect() == []
    assert identify_languages(make_documents(spark, ["words"]), model).collect() == [
        (0, "und", 0)
    ]


def test_held_out_accuracy_and_saved_model_inference_without_labels(
    spark, data_dirs, tmp_path
):
    docs = DOCUMENTS.read(spark, data_dirs["medium"])
    model_path = str(tmp_path / "model")
    predictions = collect_sorted(
        jobs.document_languages(spark, data_dirs["medium"], save_to=model_path)
    )
    correct = [
        row.lang_pred == doc.lang
        for row, doc in zip(predictions, collect_sorted(docs))
        if row.held_out
    ]
    assert len(correct) > 200 and sum(correct) >= 0.95 * len(correct)

    docs.withColumn("lang", F.lit("xx")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_sorted(
            jobs.document_languages(spark, str(tmp_path), load_from=model_path)
        )
        == predictions
    )
