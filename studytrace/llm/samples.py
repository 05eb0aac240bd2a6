"""Size-limited samples of labelled documents for training classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.llm.texts import sanitise_text
from studytrace.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 32


class Sample(NamedTuple):
    """Full texts with 0/1 labels. Each weight is the number of documents that row represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    extras: list[pa.Array]


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_docs: int,
    max_bytes: int,
    extra_columns: Sequence[Column] = (),
) -> Sample:
    """Collect a stratified sample of at most ``max_docs`` documents and ``max_bytes`` of text.

    Each class gets half of both budgets. Documents are selected in ``doc_id`` hash order, so the
    sample and its order are independent of partitioning. Labels other than 0 and 1 are ignored, and
    a document with both is labelled 1. Texts are never truncated: any that exceeds a quarter of its
    class's byte budget is skipped.
    """
    spark = docs.sparkSession
    max_class_bytes = max_bytes // 2
    doc_labels = labels.select("doc_id", F.col(label).try_cast("int").alias("label"))
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    n_bytes = F.sum(F.octet_length(sanitise_text("text")) + _ROW_OVERHEAD_BYTES).alias(
        "n_bytes"
    )
    candidates = materialize(
        docs.groupBy("doc_id").agg(n_bytes).join(doc_labels, "doc_id")
    )

    class_samples = [
        pa.schema(
            {"doc_id": "int64", "label": "int32", "weight": "double"}
        ).empty_table()
    ]
    for label_value, n_docs in candidates.groupBy("label").count().collect():
        is_eligible = (F.col("label") == label_value) & (
            F.col("n_bytes") <= max_class_bytes // 4
        )
        hash_ordered = candidates.filter(is_eligible).orderBy(
            F.xxhash64("doc_id"), "doc_id"
        )
        sampled = hash_ordered.limit(max_docs // 2).toArrow()
        sampled = sampled.filter(
            np.cumsum(sampled["n_bytes"].to_numpy()) <= max_class_bytes
        )
        weights = np.full(len(sampled), n_docs / max(len(sampled), 1))
        class_samples.append(
            pa.table(
                [sampled["doc_id"], sampled["label"], weights],
                schema=class_samples[0].schema,
            )
        )

    aliased_extras = [
        column.alias(f"extra_{index}") for index, column in enumerate(extra_columns)
    ]
    doc_texts = docs.select(
        "doc_id", sanitise_text("text").alias("text"), *aliased_extras
    )
    sampled_labels = F.broadcast(
        spark.createDataFrame(pa.concat_tables(class_samples).combine_chunks())
    )
    table = doc_texts.join(sampled_labels, "doc_id").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    _, texts, *extra_arrays, label_values, weights = (
        column.combine_chunks() for column in table.columns
    )
    return Sample(texts, label_values.to_numpy(), weights.to_numpy(), extra_arrays)
