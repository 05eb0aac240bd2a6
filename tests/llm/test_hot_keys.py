"""Test that skew joins split hot keys caused by large sites, duplicate pages and common lines."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from studytrace.llm import line_alignment, style_tree
from studytrace.sources.scratch import materialize
from tests.comparing import explain_plan
from tests.llm.corpora import prose

_SKEW_JOIN_PATTERN = re.compile(
    r"^\(\d+\) \w+Join\(skew=true\).*\nLeft keys \[\d+\]: \[(\w+)#", re.M
)


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled and a 2 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    # AQE splits a skewed partition by map task, so materialized tables need several files.
    session.conf.set("spark.sql.files.maxRecordsPerFile", "150")
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    return session


def spread(session: SparkSession, **columns: list) -> DataFrame:
    return materialize(session.createDataFrame(pa.table(columns)).repartition(4))


def capture_skew_join_keys(monkeypatch, module) -> list[str]:
    """Patch ``module.materialize`` to append each skew join's first key to the returned list."""
    keys = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        df.toArrow()
        keys.extend(_SKEW_JOIN_PATTERN.findall(explain_plan(df)))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return keys


def test_large_site_and_duplicate_pages_trigger_skew_joins(session, monkeypatch):
    rng = random.Random(0)
    keys = capture_skew_join_keys(monkeypatch, style_tree)
    articles = [prose(rng, 12) for _ in range(400)] + [prose(rng, 12)] * 1600
    pages = spread(
        session,
        page_id=list(range(2000)),
        url=[f"https://site.example/{i}" for i in range(2000)],
        html=[f"<article><p>{article}</p></article>" for article in articles],
    )
    actual = style_tree.extract_main_text(pages)
    assert actual.toArrow().sort_by("page_id")["text"].to_pylist() == articles
    assert "node" in keys and "page" in _SKEW_JOIN_PATTERN.findall(explain_plan(actual))


def test_common_line_and_frequently_quoted_document_trigger_skew_joins(
    session, monkeypatch
):
    rng = random.Random(0)
    keys = capture_skew_join_keys(monkeypatch, line_alignment)
    footer = prose(rng, 20)
    quotes, unique_lines = ([prose(rng, 20) for _ in range(1000)] for _ in range(2))
    texts = [
        "\n".join([*quotes, footer]),
        *(f"{a}\n{b}\n{footer}" for a, b in zip(quotes, unique_lines)),
    ]
    docs = spread(session, doc_id=list(range(len(texts))), text=texts)
    actual = line_alignment.remove_copied_blocks(docs)
    assert actual.toArrow().sort_by("doc_id")["text"].to_pylist() == [
        texts[0],
        *unique_lines,
    ]
    assert "hash" in keys and "id" in _SKEW_JOIN_PATTERN.findall(explain_plan(actual))
