"""Small test corpora. All words, texts and sites in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa zé ñi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul ß no break\x1cseparator\x85next",
    "日本語のテキストには空白がありません。" * 5,
    "emoji 👩‍👩‍👧 and \x00 nul, it's we'll 12345 <|endoftext|>",
    "same " * 300,
    "\n\nblank lines\r\n\r\naround\n\n",
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    "bits copied_from count counted first hash id identity label length lines n node number origin "
    "page partition rank row score shard size value verdict version weight words"
).split()


def prose(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0 and extra, clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(
        dict.fromkeys([*_CLASHING_COLUMNS, "a.b"], F.lit("extra"))
    )


def collect_sorted(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
