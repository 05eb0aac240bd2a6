"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrace.functions.values import double_array
from studytrace.llm import bpe, language_id, whitening
from studytrace.llm.backoff import compute_backoff_scores
from studytrace.llm.binary_codes import build_index, find_nearest_neighbours
from studytrace.llm.importance import ImportanceModel, fit_importance, resample
from studytrace.llm.line_alignment import remove_copied_blocks
from studytrace.llm.mixing import mix_sources
from studytrace.llm.order_minhash import fingerprint
from studytrace.llm.quality import QualityModel, fit_quality, quality_score
from studytrace.llm.simhash import find_near_duplicate_groups
from studytrace.llm.stored_models import load_model, save_model
from studytrace.llm.style_tree import extract_main_text
from studytrace.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from studytrace.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from studytrace.sources.scratch import materialize

# Assigned round-robin to the sources, in order.
SOURCE_WEIGHTS = (5, 2, 1)
# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.5


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(PAGES.read(spark, data_dir))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by ``every``."""
    vectors = EMBEDDINGS.read(spark, data_dir)
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % every == 0)
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score each document's quality. A third are ``held_out`` from training for evaluation.

    The only metadata feature is the log2 bucket of the recorded length: using language or source
    would propagate label bias to the corpus. If ``save_to`` is set, the model is saved to that
    directory. If ``load_from`` is set, a saved model is used and no training or labels are needed.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_in_fold(1, 3)
    metadata = [F.floor(F.log2("n_chars"))]
    if load_from:
        model = load_model(spark, QualityModel, load_from)
    else:
        model = fit_quality(
            docs, LABELS.read(spark, data_dir).filter(~held_out), metadata=metadata
        )
    if save_to:
        save_model(spark, model, save_to)
    return _build_predictions(docs, held_out, quality_score(model, metadata=metadata))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the model used by ``toxicity_scores``."""
    labels = LABELS.read(spark, data_dir).filter(~_is_toxicity_holdout())
    return fit_toxicity(DOCUMENTS.read(spark, data_dir), labels)


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Score each document's toxicity. A fifth are ``held_out`` from training for evaluation.

    If ``save_to`` is set, the model is saved to that directory. If ``load_from`` is set, a saved
    model is used and no training or labels are needed.
    """
    if load_from:
        model = load_model(spark, ToxicityModel, load_from)
    else:
        model = build_toxicity_model(spark, data_dir)
    if save_to:
        save_model(spark, model, save_to)
    docs = DOCUMENTS.read(spark, data_dir)
    return _build_predictions(docs, _is_toxicity_holdout(), toxicity_score(model))


def token_digests(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = DOCUMENTS.read(spark, data_dir)
    return tokenise_documents(docs, bpe.load_vocabulary(ranks)).drop("ids")


def tokenise_documents(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each row's token ``ids``, with digests to verify the ids and their round trip."""
    encoded = docs.select("doc_id", bpe.round_trip(vocabulary).alias("coded"))
    return encoded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count in a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    return mix_sources(DOCUMENTS.read(spark, data_dir), SOURCE_WEIGHTS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model built from the rest of the corpus."""
    return compute_backoff_scores(DOCUMENTS.read(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    return DOCUMENTS.read(spark, data_dir).select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents from each document's text."""
    return remove_copied_blocks(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def importance_sample(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 2024,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Sample a ``share`` of the documents to approximate the benchmark's word distribution.

    If ``save_to`` is set, the model is saved to that directory. If ``load_from`` is set, a saved
    model is used, so the corpus is scanned only once and no benchmark is needed.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    if load_from:
        model = load_model(spark, ImportanceModel, load_from)
    else:
        model = fit_importance(
            docs, BENCHMARK.read(spark, data_dir), orders=[1], buckets=10_000
        )
    if save_to:
        save_model(spark, model, save_to)
    return resample(docs, model, share, min_words, seed)


def document_languages(
    spark: SparkSession,
    data_dir: str,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training for evaluation.

    If ``save_to`` is set, the model is saved to that directory. If ``load_from`` is set, a saved
    model is used and no training or language labels are needed.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    if load_from:
        model = language_id.load_languages(spark, load_from)
    else:
        model = language_id.fit_languages(docs.filter(~held_out))
    if save_to:
        language_id.save_languages(model, save_to)
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = 8,
    load_from: str | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Return each vector's leading principal components, scaled to unit variance, one per row.

    ``deviation`` is null if it overflows 64 bits, which can happen with a few million vectors or
    more. ``wide_deviation`` holds the same value with up to 38 digits.

    If ``save_to`` is set, the model is saved to that directory. If ``load_from`` is set, the saved
    mean and components are used, so queries are projected into the same space as their corpus.
    ``identity_error`` then measures how far their covariance has drifted from the fitted one.
    """
    model = whitening.load_whitener(spark, load_from) if load_from else None
    vectors = EMBEDDINGS.read(spark, data_dir)
    quantised = whitening.quantise_vectors(
        vectors, scale=1024, offset=100_000, model=model
    )
    model = model or whitening.fit_whitener(quantised, n_components)
    if save_to:
        whitening.save_whitener(spark, model, save_to)
    whitened = materialize(whitening.whiten(quantised, model))
    explained = F.get(double_array(model.explained), "pos")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("col").alias("whitened"),
        explained.alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


JOBS = (
    page_texts,
    embedding_neighbours,
    quality_scores,
    toxicity_scores,
    language_model_scores,
    document_fingerprints,
    deduplicated_lines,
    near_duplicates,
    source_mix,
    token_digests,
    importance_sample,
    document_languages,
    whitened_embeddings,
)


def load_reference_sql(name: str) -> str:
    """Load the named DuckDB reference query, which runs against the same tables."""
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by id hash. Documents with a null id are scored but never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _is_in_fold(0, 5)


def _build_predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
