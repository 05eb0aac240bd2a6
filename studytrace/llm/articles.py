"""Article extraction from the DOM branches that remain after site style tree pruning.

Ads and comments vary across pages as much as articles do, and a host may have only one page, so
elements marked up as boilerplate and link lists are removed as well. The remaining element whose
direct paragraphs have the highest weight is the article's core. A comment thread may be longer, but
its text is spread over many elements. The selection then expands from the core for as long as the
body text continues.
"""

import math
from collections import Counter
from typing import NamedTuple

from studytrace.llm.html_tree import TEXT_TAGS, Block, Element, Names, Page

# Tags and id, class and role keywords that commonly identify the sections of a page.
_AD_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts sponsor sponsored".split()
)
_COMMENT_NAMES = frozenset("comment comments disqus replies reply responses".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = _AD_NAMES.union(
    _COMMENT_NAMES,
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo recommended related share sharing sidebar signup "
    "social subscribe toolbar topbar trending".split(),
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Keywords that only describe position or appearance, so they don't change a name's meaning.
_LAYOUT_NAMES = _ARTICLE_NAMES.union(
    "area articles bar block body bottom box button buttons column container form global icons "
    "inline inner item left link links list media outer page panel posts primary reader right "
    "secondary section site slot stories text thread top unit user widget wrap wrapper".split()
)
_HEADER_NAMES = frozenset(["header"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HEADING_TAGS = frozenset("h1 h2 h3".split())
_SUBDIVISION_TAGS = frozenset("section table tbody td tfoot th thead tr".split())

_MAX_LINK_DENSITY = 0.6
_MAX_PARAGRAPH_LINK_DENSITY = 0.8
# Score multiplier for candidates in article markup, applied again for those under the headline.
_ARTICLE_BONUS = 3
# Score multiplier for candidates that only start at, or directly after, the page title.
_TITLE_BONUS = 2
# An article needs more blocks than just a headline, a byline and a summary.
_HEADER_BLOCKS = 3
# Minimum fraction of a branch's weight for sibling paragraphs, or a sibling container of
# paragraphs, to count as its continuation.
_PARAGRAPHS_SHARE = 0.25
_BOX_SHARE = 0.5
# Containers below this fraction of the core's importance are treated as rotating ads or bylines.
_INSET_IMPORTANCE = 0.85


class ScoredBlock(NamedTuple):
    """A text block with its node's ``importance`` and a ``weight`` that increases with length."""

    block: Block
    importance: float
    weight: float


def has_article_marker(element: Element) -> bool:
    """Return whether the element's tag or names mark it as the article or its container."""
    if element.names and not all(map(_ARTICLE_NAMES.isdisjoint, element.names)):
        return True
    return element.tag in ("article", "main")


def marks_advert(names: Names) -> bool:
    return _matches_keywords(names, _AD_NAMES)


def _matches_keywords(names: Names, keywords: frozenset[str]) -> bool:
    """Return whether any name contains a keyword and otherwise only layout words.

    For example, 'ad-slot' matches 'ad', but 'tag-cookies' doesn't match 'cookies'.
    """
    for name in names:
        if not keywords.isdisjoint(name) and _LAYOUT_NAMES.issuperset(
            set(name) - keywords
        ):
            return True
    return False


def select_article_blocks(page: Page, scored_blocks: list[ScoredBlock]) -> list[Block]:
    """Return the blocks in ``scored_blocks`` that make up the article, in document order."""
    branches = _build_branches(page, scored_blocks)

    def get_remaining_tags() -> dict[int, str]:
        """Map the position of each remaining block to its element's tag."""
        is_removed = [branches[0].removed]
        for branch in branches[1:]:
            is_removed.append(branch.removed or is_removed[branch.element.parent])
        return {
            position: page.elements[block.element].tag
            for position, (block, *_) in enumerate(scored_blocks)
            if not (is_removed[block.element] or branches[block.element].lost_own_text)
        }

    if branches[0].removed:
        return []
    core = _find_core_branch(branches, _find_title_positions(get_remaining_tags()))
    removed_siblings = _expand_from_core(branches, core)
    remaining_tags = get_remaining_tags()
    if remaining_tags and "h1" not in remaining_tags.values():
        start = min(remaining_tags)
        preceding = sorted(
            (node for node in removed_siblings if node.start < start),
            key=lambda node: node.start,
        )
        for node in _find_title_and_lead(
            preceding, core, remaining_tags[start] in _HEADING_TAGS
        ):
            node.removed = False
    return [scored_blocks[position].block for position in get_remaining_tags()]


class _Branch:
    """A page element with statistics aggregated over its remaining subtree.

    ``weight`` is the total weight of its blocks, ``own_weight`` the weight of its direct text, and
    ``prose`` the weight of its body text. ``start`` is the position of its first block and
    ``opening`` is the tag of that block's element. ``wrapping`` is a hash of the tags and classes
    on the path down to where most of its text is.
    """

    weight = own_weight = prose = rated_chars = 0.0
    n_chars = link_chars = n_links = n_blocks = wrapping = 0
    removed = lost_own_text = has_headline = in_article = False
    start, opening = math.inf, ""

    def __init__(self, element: Element):
        self.element = element
        self.is_text = element.tag in TEXT_TAGS
        self.children: list[_Branch] = []

    def add(self, position: int, scored_block: ScoredBlock) -> None:
        block, importance, weight = scored_block
        self.weight += weight
        self.own_weight += weight
        self.prose += weight
        self.rated_chars += importance * len(block.text)
        self.n_chars += len(block.text)
        self.link_chars += block.link_chars
        self.n_links += block.n_links
        self.n_blocks += 1
        self.start, self.opening = min(
            (self.start, self.opening), (position, self.element.tag)
        )

    def absorb(self, child: "_Branch") -> None:
        self.weight += child.weight
        self.rated_chars += child.rated_chars
        self.n_chars += child.n_chars
        self.link_chars += child.link_chars
        self.n_links += child.n_links
        self.n_blocks += child.n_blocks
        self.has_headline |= child.has_headline
        self.start, self.opening = min(
            (self.start, self.opening), (child.start, child.opening)
        )
        if child.is_text or child.is_paragraph():
            self.prose += child.weight
        elif child.element.tag in _SUBDIVISION_TAGS or child.opening in _HEADING_TAGS:
            self.prose += child.prose
        self.children.append(child)

    def close(self) -> None:
        """Hash this element with the highest-weight child's ``wrapping``.

        Call this after ``absorb`` has been called for every child.
        """
        heaviest_child = (
            None
            if self.is_prose()
            else max(self.children, key=lambda child: child.weight)
        )
        child_hash = heaviest_child.wrapping if heaviest_child else None
        self.wrapping = hash((self.element.tag, self.element.classes, child_hash))

    def boxes(self) -> list["_Branch"]:
        return [child for child in self.children if not child.is_text]

    def is_link_list(self) -> bool:
        is_single_link = self.n_links == 1 and self.is_text
        max_density = (
            _MAX_PARAGRAPH_LINK_DENSITY
            if self.element.tag == "p"
            else _MAX_LINK_DENSITY
        )
        is_dense = self.link_chars > max_density * self.n_chars
        return is_dense and not is_single_link and not self.has_headline

    def is_paragraph(self) -> bool:
        is_unnamed_leaf = not self.children and not self.element.is_named()
        return self.n_blocks == 1 and (self.is_text or is_unnamed_leaf)

    def is_prose(self) -> bool:
        return 2 * self.prose >= self.weight

    def is_inset(self, core: "_Branch") -> bool:
        min_importance = _INSET_IMPORTANCE * core.rated_chars / core.n_chars
        return (
            self.rated_chars / self.n_chars < min_importance and not self.has_headline
        )

    def is_titled_text(self) -> bool:
        return self.has_headline and self.n_blocks > _HEADER_BLOCKS

    def claim(self) -> float:
        """Score this branch by the weight of its paragraphs.

        Lists and wrapped paragraphs get half weight because they may be comments.
        """
        score = self.own_weight
        for child in self.children:
            if child.is_text or child.n_blocks == 1:
                score += child.weight if child.is_paragraph() else child.weight / 2
        return score


def _build_branches(page: Page, scored_blocks: list[ScoredBlock]) -> list[_Branch]:
    """Aggregate branch weights bottom-up, pruning boilerplate, link lists and empty branches."""
    branches = list(map(_Branch, page.elements))
    is_boilerplate = _flag_boilerplate(page, scored_blocks)
    for position, scored_block in enumerate(scored_blocks):
        branches[scored_block.block.element].add(position, scored_block)
    for index, branch in reversed(list(enumerate(branches))):
        branch.has_headline |= branch.element.tag == "h1"
        branch.removed = (
            is_boilerplate[index] or branch.is_link_list() or not branch.n_blocks
        )
        if index and not branch.removed:
            branch.close()
            branches[branch.element.parent].absorb(branch)
    for branch in branches:
        parent, tag, *_ = branch.element
        branch.in_article = tag == "article" or branches[parent].in_article
    return branches


def _flag_boilerplate(page: Page, scored_blocks: list[ScoredBlock]) -> list[bool]:
    """Flag elements with boilerplate markup, unless the style tree weights override it.

    An element is exempt if it holds most of the page's weight and the headline or an article.
    """
    weights = [0.0] * len(page.elements)
    first_article = next(
        (node for node in page.elements if node.tag == "article"), None
    )
    has_main_content = [node.tag in ("h1", "main") for node in page.elements]
    for block, _, weight in scored_blocks:
        weights[block.element] += weight
    for index in range(len(weights) - 1, 0, -1):
        parent, tag, names, _ = element = page.elements[index]
        weights[parent] += weights[index] if tag != "h1" else 0
        if has_main_content[index] or element is first_article:
            has_main_content[index] = not _matches_keywords(names, _COMMENT_NAMES)
            has_main_content[parent] |= has_main_content[index]

    in_article, is_boilerplate = [False], [False]
    for index, element in enumerate(page.elements[1:], 1):
        in_article.append(in_article[element.parent] or has_article_marker(element))
        is_main_container = has_main_content[index] and 2 * weights[index] > weights[0]
        is_boilerplate.append(
            not is_main_container
            and _has_boilerplate_markup(element, in_article[index])
        )
    return is_boilerplate


def _has_boilerplate_markup(element: Element, in_article: bool) -> bool:
    _, tag, names, classes = element
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    if not names:
        return False
    # A section or heading id is an anchor: it describes the topic, not the element's role.
    if (tag == "section" or tag in HEADINGS) and not classes:
        return _matches_keywords(names, _AD_NAMES | _COMMENT_NAMES)
    return (
        _matches_keywords(names, _BOILERPLATE_NAMES)
        or not in_article
        and _matches_keywords(names, _HEADER_NAMES)
    )


def _find_title_positions(tags: dict[int, str]) -> list[int]:
    """Return the positions of the first ``h1`` (falling back to ``h2``) and the next block."""
    titles = [(tag, position) for position, tag in tags.items() if tag in ("h1", "h2")]
    _, title_position = min(titles, default=("", math.inf))
    return [position for position in tags if position >= title_position][:2]


def _find_core_branch(branches: list[_Branch], title_positions: list[int]) -> _Branch:
    """Return the highest-scoring container.

    The headline bonus applies within the smallest subtree that has both a headline and body text.
    """
    scores, stack = {}, [(branches[0], False, False)]
    while stack:
        branch, is_marked, is_titled = stack.pop()
        is_marked |= has_article_marker(branch.element)
        if not any(child.is_titled_text() for child in branch.children):
            is_titled |= branch.is_titled_text()
        if not branch.is_text:
            bonus = (
                _ARTICLE_BONUS
                if is_titled
                else _TITLE_BONUS ** (branch.start in title_positions)
            )
            scores[branch] = branch.claim() * bonus * _ARTICLE_BONUS**is_marked
        stack += ((child, is_marked, is_titled) for child in branch.children)
    return max(scores, key=scores.get)


def _expand_from_core(branches: list[_Branch], core: _Branch) -> list[_Branch]:
    """Traverse from the core to the root, removing and returning siblings outside the article."""
    _prune_non_article_branches(core, core, core)
    current, is_expanding, removed_siblings = core, True, []
    while current is not branches[0]:
        parent = branches[current.element.parent]
        siblings = [child for child in parent.children if child is not current]
        if (
            parent.in_article
            or is_expanding
            and _is_part_of_running_text(parent, current)
        ):
            _prune_non_article_branches(parent, current, core)
        else:
            continuations = {
                sibling
                for sibling in siblings
                if is_expanding and _is_continuation(sibling, current, core)
            }
            parent.lost_own_text = not continuations
            is_expanding &= bool(continuations) or not siblings
            for child in siblings:
                child.removed = not (
                    child in continuations or continuations and child.is_text
                )
            removed_siblings += (child for child in siblings if child.removed)
        current = parent
    return removed_siblings


def _is_part_of_running_text(parent: _Branch, current: _Branch) -> bool:
    """Return whether ``parent`` contains body text that ``current`` is part of."""
    if (
        current.opening not in _HEADING_TAGS
        and not current.has_headline
        and parent.boxes() == [current]
    ):
        return True
    paragraphs = (
        child for child in parent.children if child.is_text and child.is_paragraph()
    )
    paragraph_weight = sum(
        child.weight for child in paragraphs if not _precedes_headline(child, current)
    )
    return (
        parent.own_weight + paragraph_weight >= _PARAGRAPHS_SHARE * current.weight
        or current.is_text
    )


def _precedes_headline(sibling: _Branch, current: _Branch) -> bool:
    return current.has_headline and sibling.start < current.start


def _is_continuation(sibling: _Branch, current: _Branch, core: _Branch) -> bool:
    """Return whether ``sibling`` continues ``current``.

    It must either have a similar structure or be long body text with no opening heading.
    """
    if _precedes_headline(sibling, current):
        return False
    is_untitled = (
        sibling.opening == "p" and sibling.n_blocks > 1 and not sibling.is_text
    )
    is_long = sibling.is_prose() and sibling.prose >= _BOX_SHARE * current.weight
    return (
        _are_similar_branches(sibling, current)
        or is_untitled
        and is_long
        and not sibling.is_inset(core)
    )


def _are_similar_branches(candidate: _Branch, current: _Branch) -> bool:
    """Return whether two branches have a similar structure.

    Unnamed containers are too generic to compare, unless both are single paragraphs.
    """
    is_distinctive = candidate.element.is_named() or candidate.element.tag in (
        "section",
        "li",
    )
    if candidate.element != current.element or not (
        is_distinctive or candidate.n_blocks == current.n_blocks == 1
    ):
        return False
    return (
        is_distinctive
        and candidate.is_prose()
        or candidate.wrapping == current.wrapping
    )


def _prune_non_article_branches(
    parent: _Branch, current: _Branch, core: _Branch
) -> None:
    """Remove child containers that aren't part of the parent's body text.

    These are low-importance insets, containers before the opening headline, and comment threads
    after the end of the text.
    """
    if parent.boxes() == [current]:
        return
    text_children = [
        child
        for child in parent.children
        if child is current or child.is_text or child.has_headline
    ]
    first_text = min(text_children, key=lambda child: child.start, default=None)
    last_text_start = max((child.start for child in text_children), default=-1)
    chars_by_element = Counter()
    paragraph_hashes = set()
    for container in parent.boxes():
        chars_by_element[container.element] += container.n_chars
        if container.n_blocks == 1 and not parent.is_prose():
            paragraph_hashes.add(container.wrapping)
    for container in parent.boxes():
        is_before_headline = (
            bool(first_text)
            and _precedes_headline(container, first_text)
            and not parent.in_article
        )
        is_inset = (
            container.is_inset(core)
            and 2 * chars_by_element[container.element] < parent.n_chars
        )
        is_continuation = (
            container.is_prose()
            or _are_similar_branches(container, current)
            or container.wrapping in paragraph_hashes
        )
        is_comment_thread = container.start > last_text_start and not is_continuation
        container.removed = container is not current and (
            is_before_headline or is_inset or is_comment_thread
        )


def _find_title_and_lead(
    preceding: list[_Branch], core: _Branch, has_heading: bool
) -> list[_Branch]:
    """Find the title and lead text among the branches preceding an article with no headline."""
    title_indices = [
        index for index, branch in enumerate(preceding) if branch.has_headline
    ]
    if title_indices and not (has_heading and title_indices[-1] < len(preceding) - 1):
        title, *lead_candidates = preceding[title_indices[-1] :]
        return [
            title,
            *(
                branch
                for branch in lead_candidates
                if branch.is_prose() and not branch.is_inset(core)
            ),
        ]
    headings = [
        branch
        for branch in preceding[-1:]
        if branch.n_blocks == 1 and branch.opening in _HEADING_TAGS
    ]
    return [] if has_heading else headings
