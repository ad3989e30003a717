"""Extract visible text blocks and their structural features from an HTML page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

BLOCK_FIELDS = """
    text: string, words: double, link_density: double, heading: double, in_margin: double, in_article: double,
    in_main: double, in_densest: double, beside_title: double, text_share: double, depth_share: double"""

# Tags grouped by their effect on text extraction.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = set(
    "article aside body center dialog div fieldset footer form header main menu nav section td".split()
)
_LINE_TAGS = set(
    "address blockquote br caption dd details dl dt figcaption figure hgroup hr legend li ol p pre".split()
)
_BLOCK_TAGS = (
    _HEADINGS
    | _CONTAINER_TAGS
    | _LINE_TAGS
    | set("summary table tbody tfoot th thead tr ul".split())
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)

# Tags, roles and class/id keywords, grouped by the page region they indicate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
_BOILERPLATE_NAMES = _BOILERPLATE_TAGS | set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright crumbs discussion disqus foot form
    gdpr legal login masthead modal navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_NAMES = {"content", "main"}

# Unterminated markup matches through the end of the input, which keeps scanning linear-time.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# State and topic classes, such as "has-comments" or "tag-social", do not indicate a region.
_QUALIFIER = re.compile(
    r"(?<!\S)(?:\S+?[-_])?(?:has|with|without|no|is|tag|category)[-_]\S*"
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and thousands would hit Python's int conversion limit.
_NUMERIC_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_text_blocks(html: str) -> list[tuple]:
    """Return the page's text blocks in document order, as tuples matching `BLOCK_FIELDS`.

    ``link_density`` is the fraction of a block's characters inside links, and ``heading`` is its heading level
    or 0. The ``in_`` flags indicate whether the block is inside a boilerplate element (``in_margin``: menus, ads,
    comments, etc.), an article, the main content, or the densest group (the most unlinked text by weight).
    ``text_share`` is its group's weight relative to the densest group, ``beside_title`` indicates whether its
    group has an ``h1``, and ``depth_share`` is the fraction of its group's text at the block's nesting depth.
    """
    page = _PageParser(html)
    in_article, in_main = (
        page.within(page.marked(region)) for region in ("article", "main")
    )
    in_boilerplate = _boilerplate_mask(page, in_article)
    groups = [block.box.group for block in page.blocks]
    words_at_depth: Counter[tuple[_Element, int]] = Counter()
    for block, group, is_boilerplate in zip(page.blocks, groups, in_boilerplate):
        if not is_boilerplate:
            group.has_title |= block.heading == 1
            group.words += block.unlinked_words
            words_at_depth[group, block.box.depth] += block.unlinked_words
            if group.outer:
                group.outer.group.nested_words += block.unlinked_words

    densest = max(page.closed, key=_Element.weight)
    in_densest = page.within([densest])
    if not densest.has_title:
        # The title often comes just before the content container, possibly with a byline in between.
        for i in range(max(densest.first - 3, 0), densest.first):
            levels = (1, 2) if i == densest.first - 1 else (1,)
            if page.blocks[i].heading in levels and not in_boilerplate[i]:
                groups[i], in_densest[i] = densest, True
    return [
        (
            *(
                block.text,
                block.words,
                block.link_density,
                block.heading,
                *map(float, (*flags, group.has_title)),
            ),
            group.weight() / (densest.weight() or 1),
            words_at_depth[group, block.box.depth] / (group.words or 1),
        )
        for block, group, *flags in zip(
            page.blocks, groups, in_boilerplate, in_article, in_main, in_densest
        )
    ]


def _boilerplate_mask(page: _PageParser, in_article: list[bool]) -> list[bool]:
    word_cumsum = [0, *accumulate(block.unlinked_words for block in page.blocks)]
    title_cumsum = [0, *accumulate(block.heading == 1 for block in page.blocks)]
    article_cumsum = [0, *accumulate(in_article)]

    def is_page_wrapper(element: _Element) -> bool:
        """Detect wrappers around the main content, such as a page-wide form or a "content-and-sidebar" class."""
        n_words, n_titles, n_article_blocks = (
            sums[element.end] - sums[element.first]
            for sums in (word_cumsum, title_cumsum, article_cumsum)
        )
        has_main_content = (
            n_words > 0.6 * word_cumsum[-1]
            and n_titles > 0
            and n_article_blocks == article_cumsum[-1]
        )
        return has_main_content and element.tag not in _BOILERPLATE_TAGS

    return page.within(
        element for element in page.marked("margin") if not is_page_wrapper(element)
    )


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the blocks ``first:end``. ``outer`` is its nearest ancestor container.

    A container is its own ``group`` unless it wraps a single block or is an unlabelled part of an article.
    """

    tag: str
    first: int = 0
    end: int = 0
    outer: _Element | None = None
    group: _Element | None = None
    depth: int = 0
    region: str | None = None
    content: str | None = None
    hidden: bool = False
    linked: bool = False
    heading: int = 0
    words: float = 0.0
    nested_words: float = 0.0
    has_title: bool = False

    def box(self) -> _Element:
        return self if self.tag in _CONTAINER_TAGS or not self.outer else self.outer

    def weight(self) -> float:
        """Score the group by word count, boosted if it is in an article or main region or has a title."""
        region_boost = {"article": 4, "main": 2, None: 1}[self.content]
        return (
            (self.words + self.nested_words / 2)
            * region_boost
            * (6 if self.has_title else 1)
        )


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    unlinked_words: float
    heading: int
    box: _Element


class _PageParser:
    """Single-pass HTML parser that tolerates unclosed and unmatched tags, as browsers do."""

    def __init__(self, html: str):
        self.blocks: list[_Block] = []
        self.closed: list[_Element] = []
        self._open = [_Element("")]
        self._open_tags = Counter([""])
        self._parts: list[str] = []
        self._link_chars = pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            closing, tag, attributes = match.groups("")
            tag, pos = tag.lower(), match.end()
            if closing:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
                pos = (
                    re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()
        self._close("")
        for element in reversed(self.closed):
            is_mergeable = (
                element.end - element.first < 2 or element.content == "article"
            )
            element.group = (
                element.outer.group
                if element.outer and is_mergeable and not element.region
                else element
            )

    def marked(self, region: str) -> list[_Element]:
        return [element for element in self.closed if element.region == region]

    def within(self, elements: Iterable[_Element]) -> list[bool]:
        """Return a mask of the blocks contained in any of ``elements``."""
        deltas = [0] * (len(self.blocks) + 1)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].hidden:
            self._parts.append(
                text := unescape(_NUMERIC_REFERENCE.sub(r"&#\1", raw_text))
            )
            self._link_chars += (
                len("".join(text.split())) if self._open[-1].linked else 0
            )

    def _end_block(self) -> None:
        if tokens := "".join(self._parts).split():
            text, element = " ".join(tokens), self._open[-1]
            # Estimate the word count from the text length for languages written without spaces.
            n_words = max(len(tokens), len(text) // 12)
            link_density = self._link_chars / (len(text) - len(tokens) + 1)
            self.blocks.append(
                _Block(
                    text,
                    n_words,
                    link_density,
                    n_words * (1 - link_density),
                    element.heading,
                    element.box(),
                )
            )
        self._parts, self._link_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        if tag in _BLOCK_TAGS and self._open_tags["p"]:
            self._close("p")
        if tag == self._open[-1].tag and tag in (
            "a",
            "dd",
            "dt",
            "li",
            "td",
            "th",
            "tr",
        ):
            self._close(tag)
        parent = self._open[-1]
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        region = (
            _region(tag, attr_values, parent.content is not None)
            if tag in _BLOCK_TAGS and tag != "body"
            else None
        )
        hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attr_values
            or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
        )
        element = _Element(
            tag,
            first=len(self.blocks),
            outer=parent.box(),
            depth=parent.depth + (tag in _CONTAINER_TAGS and tag != "td"),
            region=region,
            content=next(
                (
                    kind
                    for kind in ("article", "main")
                    if kind in (region, parent.content)
                ),
                None,
            ),
            hidden=parent.hidden or (hidden and tag not in ("html", "body")),
            linked=parent.linked or (tag == "a" and "href" in attr_values),
            heading=int(tag[1]) if tag in _HEADINGS else parent.heading,
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag in _HEADINGS and self._open[-1].heading:
            tag = f"h{self._open[-1].heading}"
        # A misnested inline end tag must not close a block element opened inside the inline element.
        is_misnested = self._open[-1].tag in _BLOCK_TAGS and not (
            tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or tag == "a"
        )
        if self._open_tags[tag] and not is_misnested:
            self._close(tag)

    def _close(self, tag: str) -> None:
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.end = len(self.blocks)
            if element.region or element.box() is element:
                self.closed.append(element)
            if element.tag == tag:
                return


def _region(tag: str, attributes: dict[str, str], in_content: bool) -> str | None:
    names = {tag}
    if attributes:
        attr_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        names.update(
            part.lower() for part in _NAME_PART.findall(_QUALIFIER.sub("", attr_text))
        )
    if in_content or names & _ARTICLE_NAMES:
        # An article's header contains its title, so it is not boilerplate.
        names.discard("header")
    if names & _BOILERPLATE_NAMES and tag != "main":
        return "margin"
    return (
        "article" if names & _ARTICLE_NAMES else "main" if names & _MAIN_NAMES else None
    )
