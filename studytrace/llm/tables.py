"""Definitions of the corpus tables in a data folder."""

from pyspark.sql import DataFrame

from studytrace.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lower-case ``name`` until it matches no column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name
