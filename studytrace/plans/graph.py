"""Jobs on the bipartite graph of students and the questions they answered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.values import all_not_null
from studytrace.models import latent, validation
from studytrace.operators import graph, recommendation
from studytrace.operators.logs import filter_labelled
from studytrace.sources.outputs import publish
from studytrace.sources.scratch import materialize
from studytrace.sources.tables import TRAIN_ATTEMPTS


def interaction_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the edge list with the latest outcome and both node degrees. Writes ``edges``."""
    edges = graph.interaction_edges(TRAIN_ATTEMPTS.read(spark, data_dir))
    with publish(spark, output_dir) as run:
        return run.write_table("edges", edges)


def graph_propagation(spark: SparkSession, data_dir: str, layers: int = 3) -> DataFrame:
    """Build node features by propagating answer rates through degree-normalised layers."""
    return graph.propagate_rates(TRAIN_ATTEMPTS.read(spark, data_dir), layers)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into connected components.

    Students in different components share no questions, so they can't be compared.
    """
    return graph.student_components(TRAIN_ATTEMPTS.read(spark, data_dir))


def ability_difficulty_fit(
    spark: SparkSession, data_dir: str, max_passes: int = 1000
) -> DataFrame:
    """Jointly fit abilities and difficulties so that hard papers don't bias ability estimates."""
    return latent.fit_abilities(
        TRAIN_ATTEMPTS.read(spark, data_dir), max_passes=max_passes
    )


def recommend_next_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_questions: int = 10,
    wished_chance: float = 0.7,
    rank: int = 2,
) -> DataFrame:
    """Recommend unattempted questions with a success probability near ``wished_chance``.

    Probabilities come from learned vectors with ``rank`` latent factors in addition to ability and
    ease. Each student's last answer is held out for validation. Writes ``recommendations`` (one row
    per student and question), ``validation`` metrics, and all ``nodes`` with their vectors and
    recommendation lists.
    """
    log = filter_labelled(TRAIN_ATTEMPTS.read(spark, data_dir), *graph.SIDES)
    targets = validation.targets(log, "item_id")
    weights = latent.fit_vectors(log, targets, rank)
    nodes = materialize(latent.plain_vectors(log, weights, rank))
    students, questions = (nodes.filter(all_not_null(side)) for side in graph.SIDES)

    def build_recommendations() -> DataFrame:
        return recommendation.recommend_items(
            students, questions, log, n_questions, wished_chance
        )

    def evaluate_model() -> DataFrame:
        scored = latent.score(targets.withColumnRenamed("correct", "label"), weights)
        return validation.report(scored)

    with publish(spark, output_dir) as run:
        outputs = run.write_tables(
            {"recommendations": build_recommendations, "validation": evaluate_model}
        )
        joined = nodes.join(
            recommendation.group_recommendations(outputs["recommendations"]),
            "user_id",
            "left",
        )
        array_columns = (
            F.when(all_not_null("user_id"), F.coalesce(name, F.array())).alias(name)
            for name in ("next_items", "chances")
        )
        return run.write_table(
            "nodes", joined.select(*graph.node_names(), "vector", *array_columns)
        )
