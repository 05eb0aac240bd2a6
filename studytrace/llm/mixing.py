"""Resample sources to target mixture weights using pivotal dependent rounding.

With a sampling rate of 1.4, each document in a source is included once, and a second time with
probability 0.4. Independent Bernoulli draws would let the total word count drift. The pivotal
method instead pairs two documents with fractional allocations and randomly transfers words between
them until one is rounded up or down, preserving their sum and each expected value (Deville and
Tillé, 1998). The other advances to the next pairing. Pairings run as a tree reduction, so a large
source is distributed across many tasks.

The implementation uses only Spark SQL expressions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.operators.ranking import with_position
from studytrace.operators.summaries import with_summary
from studytrace.operators.windows import Running, Total, with_window_columns
from studytrace.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute the ``copies`` of each document for a mix sized at ``share`` of the total word count.

    ``weights`` is either a mapping from source to weight, defaulting to zero, or a sequence that is
    assigned round-robin to the sources in code point order, nulls last. Each ``target`` is capped
    at ``max_copies`` times its ``source_size``, and the excess is redistributed. A source's total
    ``taken`` words differ from its target by at most half of one document's ``size``. The result is
    deterministic for a given ``seed``, regardless of partitioning.

    ``docs`` must have ``doc_id``, ``source`` and ``text``; other columns are ignored. Null is
    treated as a regular source. Null and empty texts have size 0 and get no copies. Within a
    source, rows with the same id, including null, count as one document. Empty input returns no
    rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    doc_sizes = materialize(
        docs.groupBy("source", "doc_id").agg(F.sum(n_words).alias("size"))
    )
    totals = F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    sources = _with_weights(
        materialize(doc_sizes.groupBy("source").agg(*totals)), weights
    )
    targets = materialize(_with_targets(materialize(sources), share, max_copies))
    targets = targets.withColumnRenamed("source", "target_source")
    docs_with_targets = doc_sizes.join(
        targets, F.col("source").eqNullSafe(F.col("target_source"))
    )

    sampling_rate = F.least(F.try_divide("target", "source_size"), F.lit(max_copies))
    n_leaves = F.ceil(F.col("n_docs") / fan_in)
    fractional_docs = docs_with_targets.filter(
        (F.col("size") > 0) & (sampling_rate % 1 > 0)
    ).select(
        "source_no",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_leaves).alias("node"),
        "size",
        "doc_id",
        (sampling_rate % 1 * F.col("size")).alias("words"),
    )
    max_leaves = targets.agg(F.max(n_leaves)).first()[0] or 1
    rounded_up = _round_copies(fractional_docs, max_leaves, fan_in, seed).toDF(
        "up_source", "up_id"
    )

    join_condition = F.expr("source_no = up_source AND doc_id <=> up_id")
    extra_copy = F.isnotnull("up_source").cast("int")
    copies = F.when(F.col("size") > 0, F.floor(sampling_rate) + extra_copy).otherwise(0)
    return docs_with_targets.join(rounded_up, join_condition, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its ``mix_sources`` copy count, preserving all columns."""
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    copy_counts = (
        mix.filter("copies > 0")
        .select("doc_id", "source", "copies")
        .toDF("id", "from", "n")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & F.col(
        "source"
    ).eqNullSafe(F.col("from"))
    replicated = rows.join(copy_counts, join_condition).select(
        "row", F.explode(F.sequence(F.lit(1), "n"))
    )
    return replicated.select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    indexed_sources = with_position(sources, [], ["source"], "source_no")
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
                weight
            )
    else:
        weight_index = (F.col("source_no") % len(weights)).cast("int")
        weight = F.get(F.lit([float(value) for value in weights]), weight_index)
    return indexed_sources.withColumn("weight", F.greatest(weight, F.lit(0.0)))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count using single-pass water-filling.

    Sources saturate in order of their capacity-to-weight ratio. Assuming that a prefix of them is
    saturated gives a candidate water level (words per unit weight) for the rest. The true level is
    the maximum over all prefixes.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = (max_copies * size).cast("double")
    running_totals = with_window_columns(
        sources.withColumn("fills_at", F.try_divide(capacity, weight)),
        [],
        ["fills_at", "source_no"],
        size_so_far=Running(size),
        weight_so_far=Running(weight),
        all_size=Total(size),
        all_weight=Total(weight),
    )
    remaining_words = share * F.col("all_size") - max_copies * (
        F.col("size_so_far") - size
    )
    remaining_weight = F.col("all_weight") - F.col("weight_so_far") + weight
    level = F.max(F.when(weight > 0, F.try_divide(remaining_words, remaining_weight)))
    target = F.least(capacity, F.coalesce("level", F.lit(0.0)) * weight).alias("target")
    return with_summary(running_totals, level=level).select(*sources.columns, target)


def _round_copies(
    fractional_docs: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the documents whose copy count is rounded up.

    Each tree node passes one unrounded document to its parent. The document remaining at a source's
    root is rounded to the nearest whole copy.
    """
    rounded_up_by_level = []
    while n_nodes:
        members = F.sort_array(
            F.collect_list(F.struct("size", "doc_id", "words")), asc=False
        )
        nodes = fractional_docs.groupBy("source_no", "node").agg(
            members.alias("members")
        )
        outcome = _round_pairwise(F.col("members"), seed).alias("outcome")
        level = materialize(nodes.select("source_no", "node", outcome))
        rounded_up_by_level.append(
            level.select("source_no", F.explode("outcome.rounded_up").alias("doc_id"))
        )
        parent = F.floor(F.col("node") / fan_in).alias("node")
        fractional_docs = level.select("source_no", parent, "outcome.pivot.*")
        n_nodes = -(-n_nodes // fan_in) if n_nodes > 1 else 0
    rounded_up_at_root = fractional_docs.filter(
        2 * F.col("words") >= F.col("size")
    ).select("source_no", "doc_id")
    return reduce(DataFrame.union, rounded_up_by_level, rounded_up_at_root)


def _round_pairwise(members: Column, seed: int) -> Column:
    """Round a node's documents pairwise, largest first, so the final pivot tends to be small."""

    def build_state(pivot: Column, rounded_up: Column) -> Column:
        return F.struct(pivot.alias("pivot"), rounded_up.alias("rounded_up"))

    def round_pair(acc: Column, doc: Column) -> Column:
        pivot = acc["pivot"]
        rounded_up = acc["rounded_up"]
        total_words = pivot["words"] + doc["words"]
        upper_bound = F.least(total_words, pivot["size"])
        lower_bound = F.greatest(total_words - doc["size"], F.lit(0))
        uniform_draw = (
            F.xxhash64(pivot["doc_id"], doc["doc_id"], F.lit(seed)) / 2.0**64 + 0.5
        )

        def transfer(recipient: Column, donor: Column) -> Column:
            updated_rounded_up = F.concat(rounded_up, F.array(recipient["doc_id"]))
            round_up_state = build_state(
                donor.withField("words", total_words - recipient["size"]),
                updated_rounded_up,
            )
            round_down_state = build_state(
                recipient.withField("words", total_words), rounded_up
            )
            return F.when(total_words >= recipient["size"], round_up_state).otherwise(
                round_down_state
            )

        pivot_is_recipient = (
            uniform_draw * (upper_bound - lower_bound) < pivot["words"] - lower_bound
        )
        return F.when(pivot_is_recipient, transfer(pivot, doc)).otherwise(
            transfer(doc, pivot)
        )

    initial_state = build_state(members[0], F.slice(members["doc_id"], 1, 0))
    return F.aggregate(F.slice(members, 2, F.size(members)), initial_state, round_pair)
