"""Extract text lines from an HTML page and classify each by its surrounding markup."""

from __future__ import annotations

import bisect
import html
import itertools
import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Line roles inferred from markup: FURNITURE is boilerplate, PROSE is article content, UNMARKED is undetermined.
FURNITURE, UNMARKED, PROSE = range(3)

# Match a comment, raw text element, declaration or tag. Any of these may be truncated at the end of the page.
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*+>?"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas object select svg template video".split()
)
_CONTAINER_TAGS = "address article body br center details div dl fieldset figure hr main ol section summary table tr ul"
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_BLOCK_TAGS | frozenset(_CONTAINER_TAGS.split())
# Keywords that indicate boilerplate in a class, id or role attribute.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Minimum fraction of a page's candidate content that the headline's container must hold to count as the article.
_MIN_ARTICLE_FRACTION = 1 / 3


class Line(NamedTuple):
    """The text of one block and its role: FURNITURE, UNMARKED or PROSE."""

    text: str
    role: int


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with its inherited flags and the range of element indices that it spans."""

    tag: str = ""
    parent: _Element | None = None
    start: int = 0
    furniture: bool = False
    prose: bool = False
    link: bool = False
    # 1 inside <main>, 2 inside <article>.
    depth: int = 0
    end: float = math.inf

    def holds(self, other: _Element) -> bool:
        return self.start <= other.start < self.end


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's non-empty text blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles and comments are skipped, and ``<br>`` ends a block. Text outside ``<article>`` (or ``<main>``
    as a fallback) is boilerplate if the page has such an element. Link-only lines outside these elements are also
    boilerplate, as is anything outside the element containing both the headline and a substantial share of the text.
    An article with the page's only headline can be kept even inside a form or an element with a boilerplate name.
    """
    tokens = _MARKUP_RE.split(page)
    lines = _extract_lines_with_elements(tokens, set())
    if wrappers := _find_article_wrappers(lines):
        lines = _extract_lines_with_elements(tokens, wrappers)
    depth = max(
        (element.depth for _, element in lines if not element.furniture), default=0
    )
    container = _find_headline_container(
        [line for line in lines if _classify_element(line[1], depth) != FURNITURE]
    )
    return [
        Line(
            text,
            (
                _classify_element(element, depth)
                if container.holds(element)
                else FURNITURE
            ),
        )
        for text, element in lines
    ]


def _extract_lines_with_elements(
    tokens: list[str], wrappers: set[int]
) -> list[tuple[str, _Element]]:
    """Return each block's text and element. Elements whose start index is in ``wrappers`` are never boilerplate."""
    stack, blocks = _OpenElementStack(wrappers), [[]]
    for text, closing, tag, attributes in zip(
        tokens[::5], [*tokens[2::5], ""], [*tokens[3::5], ""], [*tokens[4::5], ""]
    ):
        if text:
            blocks[-1].append((_unescape_html(text), stack.current))
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS and blocks[-1]:
                blocks.append([])
            if closing:
                stack.close(tag)
            else:
                stack.open(tag, attributes)
    return [line for line in map(_join_block_text, blocks) if line]


def _find_article_wrappers(lines: list[tuple[str, _Element]]) -> set[int]:
    """Return the start indices of boilerplate elements that wrap the article containing the only headline.

    The result is empty unless that article is longer than all non-boilerplate text combined.
    """
    headlines = [element for _, element in lines if element.tag == "h1"]
    if len(headlines) != 1 or not (headlines[0].furniture and headlines[0].depth == 2):
        return set()
    ancestors = [headlines[0]]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    article_to_root = list(
        itertools.dropwhile(lambda element: element.tag != "article", ancestors)
    )
    article_length = sum(
        len(text) for text, element in lines if article_to_root[0].holds(element)
    )
    retained_length = sum(len(text) for text, element in lines if not element.furniture)
    return {
        element.start
        for element in article_to_root
        if element.furniture and article_length > retained_length
    }


class _OpenElementStack:
    """Stack of currently open elements. Tolerates missing and unmatched end tags, as browsers do."""

    def __init__(self, wrappers: set[int]) -> None:
        self.wrappers = wrappers
        self.current = _Element()
        self.opened = 1
        self.counts: Counter[str] = Counter()

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag == self.current.tag and tag in ("a", "dd", "dt", "li", "td", "th"):
            self.close(tag)
        parent = self.current
        is_prose = parent.prose or tag in _PROSE_TAGS
        is_link = parent.link or tag == "a"
        depth = max(parent.depth, {"main": 1, "article": 2}.get(tag, 0))
        is_boilerplate = self.opened not in self.wrappers and _is_boilerplate(
            tag, attributes, parent
        )
        self.current = _Element(
            tag, parent, self.opened, is_boilerplate, is_prose, is_link, depth
        )
        self.opened += 1
        self.counts[tag] += 1

    def close(self, tag: str) -> None:
        remaining = max(self.counts[tag] - 1, 0)
        while self.counts[tag] > remaining:
            self.counts[self.current.tag] -= 1
            self.current.end = self.opened
            self.current = self.current.parent


def _unescape_html(text: str) -> str:
    """Decode character references, first truncating numeric ones to stay within Python's integer digit limit."""
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _is_boilerplate(tag: str, attributes: str, parent: _Element) -> bool:
    # Some sites wrap the whole page in a form, and an article's own header contains its headline.
    if tag in ("html", "body", "main"):
        return False
    has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
        tag == "header" and parent.depth == 2
    )
    return (
        parent.furniture
        or has_boilerplate_tag
        or bool(attributes and _has_boilerplate_attributes(attributes))
    )


def _has_boilerplate_attributes(attributes: str) -> bool:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    # Ignore names such as "has-sidebar", which describe the surrounding layout rather than the element itself.
    own_names = " ".join(
        name
        for name in names
        if not name.startswith(("has-", "with-", "no-", "tag-", "category-"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden or not _BOILERPLATE_NAMES.isdisjoint(
        re.findall("[a-z]+", own_names)
    )


def _join_block_text(block: list[tuple[str, _Element]]) -> tuple[str, _Element] | None:
    """Return a block's text and the element of its first word, preferring words outside links.

    Inline boilerplate is dropped unless the block has no other text.
    """
    content = [fragment for fragment in block if not fragment[1].furniture]
    for fragments in (content, block):
        if text := " ".join("".join(text for text, _ in fragments).split()):
            candidates = [
                element for chunk, element in fragments if any(map(str.isalnum, chunk))
            ] or [fragments[0][1]]
            return text, next(
                (element for element in candidates if not element.link), candidates[0]
            )
    return None


def _classify_element(element: _Element, article_depth: int) -> int:
    if (
        element.furniture
        or element.depth < article_depth
        or (element.link and not element.depth)
    ):
        return FURNITURE
    return PROSE if element.depth and element.prose and not element.link else UNMARKED


def _find_headline_container(lines: list[tuple[str, _Element]]) -> _Element:
    """Return the article containing the page's only headline, or else its nearest ancestor with enough body text."""
    headlines = [element for _, element in lines if element.tag == "h1"]
    if len(headlines) != 1:
        return _Element()
    body_lines = sorted(
        (element.start, len(text)) for text, element in lines if element.tag != "h1"
    )
    offsets = [0, *itertools.accumulate(size for _, size in body_lines)]
    element = headlines[0].parent
    while element.parent and element.tag != "article":
        size = (
            offsets[bisect.bisect(body_lines, (element.end,))]
            - offsets[bisect.bisect(body_lines, (element.start,))]
        )
        if (
            element.depth < 2
            and element.tag not in ("header", "section")
            and size >= _MIN_ARTICLE_FRACTION * offsets[-1]
        ):
            break
        element = element.parent
    return element
