"""Parse possibly malformed HTML into an element tree and its text blocks."""

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z)
    | <(?P<unread>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>)
      .*?(?:</(?P=unread)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    | (?P<stray><)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id\s*=|role|hidden|style", re.IGNORECASE)
# Matches a word in camel, snake or kebab case. Letters mixed with digits are skipped because they
# indicate an auto-generated name.
_NAME_PART = re.compile(
    r"(?:(?<![A-Za-z0-9])(?:[A-Z]{2,}|[a-z]+)|(?<![0-9])[A-Z][a-z]+)(?!\d*[a-z])"
)
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{3,}")

# Tag categories, based on the HTML standard.
TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption caption".split()
)
_BLOCK_TAGS = TEXT_TAGS | frozenset(
    "address article aside br center details dialog div fieldset footer form header hr main menu "
    "nav section summary table tbody td tfoot th thead tr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Open tags that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# An element's id, classes and roles, each split into words.
Names = tuple[tuple[str, ...], ...]


class Element(NamedTuple):
    """A block-level element. Classes are stored as text in ``classes`` and split in ``names``."""

    parent: int
    tag: str
    names: Names = ()
    classes: str = ""

    def is_named(self) -> bool:
        return bool(self.names or self.classes)


class Block(NamedTuple):
    """A contiguous span of visible text directly inside an element."""

    element: int
    text: str
    link_chars: int
    n_links: int


class Page(NamedTuple):
    """Elements and blocks in document order. Element 0 is the root; parents precede children."""

    elements: list[Element]
    blocks: list[Block]


class _OpenTag(NamedTuple):
    tag: str
    element: int
    hidden: bool
    in_link: bool


def parse(
    html: str, should_hide: Callable[[Names], bool] = lambda names: False
) -> Page:
    """Parse a page in linear time, skipping inline elements whose names satisfy ``should_hide``."""
    builder = _PageBuilder(should_hide)
    for token in _TOKEN.finditer(html):
        text, _, slash, tag, attributes, stray_bracket = token.groups()
        if text or stray_bracket:
            builder.add_text(text or stray_bracket)
        elif slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_block()
    return Page(builder.elements, builder.blocks)


class _PageBuilder:
    """Builds a page from tokens. ``depths`` maps each open tag to its positions in ``stack``."""

    def __init__(self, should_hide: Callable[[Names], bool]):
        self.hides = should_hide
        self.elements, self.blocks = [Element(0, "")], []
        self.stack = [_OpenTag("", 0, False, False)]
        self.depths = defaultdict(list)
        self.pieces = []
        self.link_chars = 0
        self.n_links = 0

    def add_text(self, text: str) -> None:
        top = self.stack[-1]
        if not top.hidden:
            self.pieces.append(_decode_entities(text))
            if top.in_link:
                self.link_chars += len(self.pieces[-1].strip())
                self.n_links += 1

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.blocks.append(
                    Block(self.stack[-1].element, text, link_chars, self.n_links)
                )
            self.pieces, self.link_chars, self.n_links = [], 0, 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if (
            tag in _EMPTY_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return
        names, classes, hidden = _parse_attributes(attributes)
        if tag in _BLOCK_TAGS:
            while (
                inner := self._innermost_block()
            ) == "p" or inner in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(inner)
            element = len(self.elements)
            self.elements.append(Element(self.stack[-1].element, tag, names, classes))
        else:
            element = self.stack[-1].element
            hidden = hidden or tag in _SKIPPED_TAGS or bool(names) and self.hides(names)
        top = self.stack[-1]
        is_link = tag == "a" and "href" in attributes.lower()
        self.depths[tag].append(len(self.stack))
        self.stack.append(
            _OpenTag(tag, element, top.hidden or hidden, top.in_link or is_link)
        )

    def end(self, tag: str) -> None:
        """Handle an end tag. Formatting tags such as <b> do not close blocks opened inside them."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        if depths := self.depths.get(tag):
            open_tag = self.stack[depths[-1]]
            is_formatting = (
                tag not in _BLOCK_TAGS and tag != "a" and not open_tag.hidden
            )
            if not is_formatting or open_tag.element == self.stack[-1].element:
                self._close(tag)

    def _innermost_block(self) -> str:
        return self.elements[self.stack[-1].element].tag

    def _close(self, tag: str) -> None:
        depth = self.depths[tag][-1]
        while len(self.stack) > depth:
            if self.stack[-1].element != self.stack[-2].element:
                self.end_block()
            self.depths[self.stack.pop().tag].pop()


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "�", text))


def _parse_attributes(source: str) -> tuple[Names, str, bool]:
    """Return an element's names, its classes without serial numbers, and whether it is hidden."""
    if not source or not _RELEVANT_ATTRIBUTE.search(source):
        return (), "", False
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    raw_names = " ".join(
        attrs.get(name, "") for name in ("id", "class", "role")
    ).split()
    names = {tuple(map(str.lower, _NAME_PART.findall(name))) for name in raw_names}
    classes = " ".join(_SERIAL_NUMBER.sub("", attrs.get("class", "")).split())
    hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", "").lower())
    )
    return tuple(sorted(filter(None, names))), classes, hidden
