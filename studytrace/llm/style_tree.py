"""Extract the main text of web pages using a site style tree.

The pages of a host are merged into one tree, in which elements with the same path share a node.
Content that repeats across a site is boilerplate, so a node's importance combines the entropy of
its layouts with the diversity of its text. Node importances are aggregated bottom-up into a
composite importance per subtree, and low-scoring text blocks and subtrees are removed from each
page (Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", 2003).

The importances also weight the remaining subtrees. ``articles`` uses those weights to separate the
article from the surrounding adverts and comments.
"""

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrace.llm.articles import (
    HEADINGS,
    ScoredBlock,
    select_article_blocks,
    marks_advert,
    has_article_marker,
)
from studytrace.llm.html_tree import TEXT_TAGS, Block, Element, Page, parse
from studytrace.llm.texts import map_texts
from studytrace.sources.scratch import materialize

# A subtree with at least this share of a page's non-repeated text is never treated as template.
_MEANINGFUL_SHARE = 0.1

_OUTLINE_SCHEMA = (
    "array<struct<node: bigint, style: int, n_chars: bigint, contents: array<int>>>"
)
_OUTLINE_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "node": "int64",
            "style": "int32",
            "n_chars": "int64",
            "contents": pa.list_(pa.int32()),
        }
    )
)


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.55, distinct_siblings: int = 8
) -> DataFrame:
    """Extract the article ``text`` and ``n_chars`` for each ``page_id``, ``url`` and ``html`` row.

    Blocks are joined with a single space, character references are decoded and whitespace is
    collapsed. Null or empty HTML, or a page with no article, yields an empty string. A page whose
    URL has no host is treated as its own site. Duplicate pages count once in the site statistics,
    but each gets an output row. Pages are never truncated by length or depth, and other columns
    are ignored.

    Matching siblings get separate nodes up to ``distinct_siblings``. Later ones are treated as
    list items and scored together.
    """
    host = F.regexp_extract("url", r"^(?:[^:/?#]*:)?//(?:[^/?#]*@)?([^:/?#]+)", 1)
    site = F.xxhash64(F.coalesce(F.lower(F.nullif(host, F.lit(""))), "html"))
    page_key = F.xxhash64(site, "html").alias("page")
    nodes = map_texts(
        lambda: partial(_build_outlines, distinct_siblings),
        _OUTLINE_SCHEMA,
        "html",
        site,
    )
    outlines = materialize(
        pages.select(page_key, nodes.alias("nodes")).dropDuplicates(["page"])
    )
    occurrences = outlines.select("page", F.inline("nodes"))
    node_scores = materialize(_score_style_nodes(occurrences))
    scores_by_page = materialize(
        occurrences.select("page", "node")
        .join(node_scores, "node")
        .groupBy("page")
        .agg(F.collect_list(F.struct(node_scores.columns)).alias("ratings"))
    )

    def extract_batch(htmls: pa.Array, sites: pa.Array, scores: pa.Array) -> pa.Array:
        rows = zip(htmls.to_pylist(), sites.to_pylist(), scores.to_pylist())
        texts = [
            _extract_page_text(*row, min_importance, distinct_siblings) for row in rows
        ]
        return pa.array(texts, pa.string())

    text = map_texts(lambda: extract_batch, "string", "html", site, F.col("ratings"))
    scored_pages = pages.select("page_id", "url", "html", page_key).join(
        scores_by_page, "page", "left"
    )
    extracted = scored_pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _score_style_nodes(occurrences: DataFrame) -> DataFrame:
    """Compute the ``_NodeScore`` fields for every node that appears on more than one page.

    Entropies use the node's page count as the log base. Both aggregations combine rows map-side
    before the shuffle, so very large sites do not cause task skew.
    """

    def build_feature(is_style: bool, value: Column, n_chars: Column) -> Column:
        fields = {
            "is_style": F.lit(is_style),
            "value": value,
            "n_chars": n_chars.cast("bigint"),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    contents = F.transform(
        "contents", lambda content: build_feature(False, content, F.lit(0))
    )
    features = F.array_append(
        contents, build_feature(True, F.col("style"), F.col("n_chars"))
    )
    is_style = F.col("is_style")
    n = F.col("n")
    n_pages = F.col("n_pages")
    node_stats = (
        occurrences.select("node", F.inline(features))
        .groupBy("node", "is_style", "value")
        .agg(F.count("*").alias("n"), F.sum("n_chars").alias("n_chars"))
        .groupBy("node")
        .agg(
            F.sum(F.when(is_style, n)).alias("n_pages"),
            F.sum(F.when(is_style, n * F.log(n))).alias("style_repetition"),
            F.avg(F.when(~is_style, F.log(n))).alias("content_entropy"),
            F.sum("n_chars").alias("n_chars"),
        )
    )
    # Discount small samples: two matching pages may be duplicates, while twenty imply a template.
    confidence = (n_pages - 1) / (n_pages + 1)
    return node_stats.filter(n_pages > 1).select(
        "node",
        (1 - F.col("style_repetition") / (n_pages * F.log(n_pages))).alias(
            "presentation"
        ),
        (
            1 - confidence * F.coalesce("content_entropy", F.lit(0)) / F.log(n_pages)
        ).alias("content"),
        (F.col("n_chars") / n_pages).alias("mean_chars"),
    )


class _NodeScore(NamedTuple):
    """A node's presentation and content importance (0 to 1) and its mean non-link text length."""

    presentation: float
    content: float
    mean_chars: float

    def importance(self) -> float:
        """Combine both scores. Presentation can raise the content score at most halfway to 1."""
        return self.content + (1 - self.content) * self.presentation / 2


def _is_plain_text_element(element: Element) -> bool:
    """Check for an unnamed paragraph, heading or list, which belongs to its parent's node."""
    return element.tag in TEXT_TAGS and not element.is_named()


def _style_signature(element: Element) -> str:
    return ".".join((element.tag, *map("-".join, element.names), element.classes))


def _compute_node_ids(page: Page, site: int, distinct_siblings: int) -> list[int]:
    """Return each element's style tree node ID, a hash of the site and the element's path.

    A table that follows paragraphs is assumed to hold data rather than layout, so it belongs to
    its parent's node as they do.
    """
    node_ids = [site % 2**63]
    sibling_counts = Counter()
    paragraph_parents = set()
    in_data_table = [False]
    for element in page.elements[1:]:
        parent = element.parent
        tag = element.tag
        node_id = node_ids[element.parent]
        in_data_table.append(
            in_data_table[parent] or tag == "table" and parent in paragraph_parents
        )
        if tag == "p" and parent:
            paragraph_parents.add(parent)
        if not (_is_plain_text_element(element) or in_data_table[-1]):
            sibling_counts[element] += tag not in TEXT_TAGS
            segment = f"{_style_signature(element)} {min(sibling_counts[element], distinct_siblings)}"
            node_id = xxhash.xxh3_64_intdigest(segment.encode(), node_id) >> 1
        node_ids.append(node_id)
    return node_ids


def _build_outlines(
    distinct_siblings: int, htmls: pa.Array, sites: pa.Array
) -> pa.Array:
    pages = zip(htmls.to_pylist(), sites.to_pylist())
    return pa.array(
        [_build_outline(*page, distinct_siblings) for page in pages],
        _OUTLINE_ARROW_TYPE,
    )


def _build_outline(html: str, site: int, distinct_siblings: int) -> list[tuple]:
    """Return the ID, layout hash, non-link text length and text hashes of each node on the page."""
    page = parse(html, marks_advert)
    node_ids = _compute_node_ids(page, site, distinct_siblings)
    layouts = defaultdict(list)
    contents = defaultdict(set)
    n_chars = defaultdict(int)
    for element in page.elements[1:]:
        layouts[node_ids[element.parent]].append(_style_signature(element))
    for block in page.blocks:
        contents[node_ids[block.element]].add(_checksum(block.text))
        n_chars[node_ids[block.element]] += len(block.text) - block.link_chars
    return [
        (
            node_id,
            _checksum(" ".join(layouts[node_id])),
            n_chars[node_id],
            list(contents[node_id]),
        )
        for node_id in set(node_ids)
    ]


def _checksum(text: str) -> int:
    """Hash the text without its digits, so that dates and counters don't mask template text.

    Digits are kept if they make up at least half of the bytes.
    """
    encoded = text.encode()
    without_digits = encoded.translate(None, b"0123456789")
    return (
        zlib.crc32(
            without_digits if 2 * len(without_digits) > len(encoded) else encoded
        )
        >> 1
    )


def _extract_page_text(
    html: str,
    site: int,
    score_rows: list[dict] | None,
    min_importance: float,
    distinct_siblings: int,
) -> str:
    page = parse(html, marks_advert)
    scores = {row.pop("node"): _NodeScore(**row) for row in score_rows or ()}
    node_ids = _compute_node_ids(page, site, distinct_siblings)
    article = select_article_blocks(
        page, list(_select_important_blocks(page, node_ids, scores, min_importance))
    )
    return " ".join(block.text for block in _with_subheadings(page, article))


def _with_subheadings(page: Page, article: list[Block]) -> list[Block]:
    """Restore headings that precede retained text within the article, even if they are repeated."""
    remaining_ids = set(map(id, article))
    blocks = []
    keep_block = False
    for block in reversed(page.blocks):
        is_heading = page.elements[block.element].tag in HEADINGS
        keep_block = id(block) in remaining_ids or bool(
            keep_block and is_heading and remaining_ids
        )
        remaining_ids.discard(id(block))
        if keep_block:
            blocks.append(block)
    return blocks[::-1]


def _compute_composite_importances(
    page: Page, node_ids: list[int], scores: dict[int, _NodeScore]
) -> tuple[list[float], list[float]]:
    """Return the composite importance and non-repeated text length of each element's subtree.

    The importance is the length-weighted mean over the element's own text and its children,
    adjusted by its node's presentation score.
    """
    n_chars, weighted_sums, unique_chars = ([0.0] * len(node_ids) for _ in range(3))
    for element, text, link_chars, _ in page.blocks:
        content_score = scores[node_ids[element]].content
        n_chars[element] += len(text)
        weighted_sums[element] += len(text) * content_score
        unique_chars[element] += len(text) - link_chars if content_score > 0.5 else 0
    composite = [0.0] * len(node_ids)
    for index in range(len(node_ids) - 1, 0, -1):
        if n_chars[index]:
            parent, composite[index] = (
                page.elements[index].parent,
                weighted_sums[index] / n_chars[index],
            )
            if node_ids[index] != node_ids[parent] and (
                score := scores.get(node_ids[index])
            ):
                composite[index] = _NodeScore(
                    score.presentation, composite[index], 0
                ).importance()
            n_chars[parent] += n_chars[index]
            weighted_sums[parent] += n_chars[index] * composite[index]
            unique_chars[parent] += unique_chars[index]
    return composite, unique_chars


def _flag_template_branches(
    page: Page,
    node_ids: list[int],
    scores: dict[int, _NodeScore],
    min_importance: float,
) -> list[bool]:
    """Flag elements in low-importance subtrees. Subtrees with a title or an article are exempt."""
    if all(score.content >= min_importance for score in scores.values()):
        return [False] * len(node_ids)
    composite, unique_chars = _compute_composite_importances(page, node_ids, scores)
    is_exempt = [
        elem.tag in ("h1", "h2") or has_article_marker(elem) for elem in page.elements
    ]
    for index in range(len(node_ids) - 1, 0, -1):
        is_exempt[page.elements[index].parent] |= is_exempt[index]
    in_template = [False]
    for index, element in enumerate(page.elements[1:], 1):
        is_prunable = (
            unique_chars[index] < _MEANINGFUL_SHARE * unique_chars[0]
            and not is_exempt[index]
        )
        has_low_score = (
            node_ids[index] != node_ids[element.parent]
            and composite[index] < min_importance
        )
        in_template.append(in_template[element.parent] or is_prunable and has_low_score)
    return in_template


def _select_important_blocks(
    page: Page,
    node_ids: list[int],
    scores: dict[int, _NodeScore],
    min_importance: float,
) -> Iterator[ScoredBlock]:
    """Yield the weighted blocks of important nodes. Nodes unique to this page count as important.

    A weight is importance times length, using the geometric mean of the node's average length and
    its length on this page. Inside a marked article, the threshold is relative to the article's
    highest-scoring node, because the site may repeat the article.
    """
    node_chars = defaultdict(int)
    article_ids = [0]
    max_importance = defaultdict(float, {0: 1.0})
    for block in page.blocks:
        node_chars[node_ids[block.element]] += len(block.text) - block.link_chars
    scores = {
        node_id: _NodeScore(1.0, 1.0, n_chars)
        for node_id, n_chars in node_chars.items()
    } | scores
    for index, element in enumerate(page.elements[1:], 1):
        article_ids.append(
            index if has_article_marker(element) else article_ids[element.parent]
        )
    blocks_with_ids = [
        (block, node_ids[block.element], article_ids[block.element])
        for block in page.blocks
    ]
    for _, node_id, article_id in blocks_with_ids:
        max_importance[article_id] = max(
            max_importance[article_id], scores[node_id].importance()
        )
    in_template = _flag_template_branches(page, node_ids, scores, min_importance)
    for block, node_id, article_id in blocks_with_ids:
        if in_template[block.element] and not article_id:
            continue
        score = scores[node_id]
        share = (len(block.text) - block.link_chars) / max(node_chars[node_id], 1)
        if score.importance() >= min_importance * max_importance[article_id]:
            length = math.sqrt(score.mean_chars * node_chars[node_id]) * share
            yield ScoredBlock(block, score.importance(), score.importance() * length)
