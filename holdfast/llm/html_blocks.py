"""Lenient single-pass HTML parser that splits a page into text blocks and the tags between them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate, groupby
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Layout containers. They share one score, so that weights learned from pages with semantic
# markup generalize to pages that only use <div>.
CONTAINERS = _word_set("article aside div footer form header main nav section")
BLOCKS = CONTAINERS | _word_set(
    """address blockquote body caption center dd details dialog dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 head hgroup hr html legend li menu ol p pre summary table tbody td tfoot
    th thead tr ul"""
)
HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
HEADING_END = "/h"
# Elements that can contain a whole article. Headers and sections only ever contain part of one.
AREAS = _word_set("article div form main td")
VOID_ELEMENTS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
IMPLICITLY_CLOSED_ELEMENTS = _word_set("dd dt li td th tr")

# Boilerplate is identified from the page's own markup: element name, role, class or id.
BOILERPLATE_ELEMENTS = _word_set(
    """aside audio button canvas dialog footer form iframe menu nav noscript object select svg
    template video"""
)
BOILERPLATE_WORDS = _word_set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget"""
)
NON_BOILERPLATE_ELEMENTS = _word_set("body h1 h2 h3 h4 h5 h6 html main")
# Classes such as "has-sidebar" or "tag-social" are modifiers and don't identify the element's role.
MODIFIER_PREFIXES = _word_set("category has is no tag with without")
# An element labelled with one of these words counts as a single area, ignoring nested areas.
STORY_WORDS = _word_set("article entry post story")
CONTENT_WORDS = STORY_WORDS | {"content"}
# A <form> or <div> classified as boilerplate is treated as the page wrapper instead if it contains
# an h1, most of the page's words, and more than this many words.
MIN_WRAPPED_WORDS = 50
# This many consecutive link-only list items count as a menu, even inside an article.
MIN_MENU_ITEMS = 3
UNDECLARED_MENU = -1

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Block:
    """Text between two block-level tags.

    ``gap`` lists the tags since the previous text, each with a boilerplate flag. ``article`` is the
    1-based id of the outermost enclosing ``<article>``, or 0 if there is none; ``furniture`` is the
    equivalent id for boilerplate. ``shared_areas`` counts the areas that contain both this block
    and the previous one, and ``by_headline`` flags blocks in the same area as the headline.
    """

    gap: list[tuple[str, bool]]
    inline_tags: list[str]
    text: str
    n_words: int
    link_share: float
    furniture: int
    article: int
    in_main: bool
    element: str
    shared_areas: int
    by_headline: bool = False

    @property
    def mostly_links(self) -> bool:
        """Whether more than half of the characters are link text."""
        return self.link_share > 0.5

    @property
    def is_top_heading(self) -> bool:
        """Whether the block is the text of an ``h1``."""
        return self.element == "h1"

    @property
    def is_prose(self) -> bool:
        """Whether the block is body text rather than a heading, link list or boilerplate."""
        return not (self.furniture or self.mostly_links or self.element in HEADINGS)


class _Element(NamedTuple):
    name: str = ""
    furniture: int = 0
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    block_name: str = ""
    n_areas: int = 0
    in_story: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Parse a page into non-empty text blocks, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    blocks, word_counts = parser.read(parts), Counter()
    for block in blocks:
        word_counts[block.furniture] += block.n_words
    for candidate_id in {block.furniture for block in blocks if block.is_top_heading}:
        is_large = word_counts[candidate_id] > max(
            word_counts.total() / 2, MIN_WRAPPED_WORDS
        )
        if is_large and parser.furniture_names[candidate_id] in ("div", "form"):
            blocks = _BlockParser(wrapper=candidate_id).read(parts)
            break
    for block in _find_article_menus(blocks):
        block.furniture = UNDECLARED_MENU
    for block in _find_headline_area(blocks):
        block.by_headline = True
    return blocks


def _find_article_menus(blocks: list[Block]) -> list[Block]:
    def is_menu_item(block: Block) -> bool:
        return block.article > 0 and block.element == "li" and block.link_share >= 1

    item_runs = (
        list(run) for is_match, run in groupby(blocks, is_menu_item) if is_match
    )
    return [
        item for items in item_runs if len(items) >= MIN_MENU_ITEMS for item in items
    ]


def _find_headline_area(blocks: list[Block]) -> list[Block]:
    """Return the blocks of the smallest area containing the headline and most of the prose.

    The result is empty if that area is the whole page. The headline is the last ``h1`` before the
    midpoint of the prose. If that yields no area (e.g. the ``h1`` is the site name), fall back to
    the area containing all ``h2`` headings.
    """
    cum_words = [0, *accumulate(block.n_words * block.is_prose for block in blocks)]
    shared_depths = [-1, *(block.shared_areas for block in blocks[1:]), -1]
    midpoint = cum_words[-1] / 2

    def find_indices(element: str, candidates: list[Block]) -> list[int]:
        return [
            i
            for i, b in enumerate(candidates)
            if b.element == element and not b.furniture
        ]

    def find_enclosing_area(heading_indices: list[int]) -> list[Block]:
        if not (heading_indices and midpoint):
            return []
        start = heading_indices[0]
        end = heading_indices[0] + 1
        while (
            cum_words[end] - cum_words[start] <= midpoint or end <= heading_indices[-1]
        ):
            depth = max(shared_depths[start], shared_depths[end])
            while shared_depths[start] >= depth:
                start -= 1
            while shared_depths[end] >= depth:
                end += 1
        return blocks[start:end] if end - start < len(blocks) else []

    last_h1 = find_indices("h1", blocks[: bisect_right(cum_words, midpoint)])[-1:]
    return find_enclosing_area(last_h1) or find_enclosing_area(
        find_indices("h2", blocks)
    )


@lru_cache(maxsize=1_024)
def _classify_start_tag(name: str, attributes: str, in_content: bool) -> str | None:
    """Classify a tag as ``main``, ``furniture`` (boilerplate), ``article``, ``story`` or None."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if name == "main" or attrs.get("role") == "main":
        return "main"
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    label_tokens = list(map(_tokenize_label, labels))
    if name not in NON_BOILERPLATE_ELEMENTS and (
        name in BOILERPLATE_ELEMENTS
        or (name == "header" and not in_content)
        or "hidden" in attrs
        or _INVISIBLE.search(attrs.get("style", ""))
        or any(_has_boilerplate_words(words, in_content) for words in label_tokens)
    ):
        return "furniture"
    if name == "article" or attrs.get("role") == "article":
        return "article"
    return (
        "story"
        if name in AREAS and not all(map(STORY_WORDS.isdisjoint, label_tokens))
        else None
    )


def _tokenize_label(label: str) -> list[str]:
    words = [word.lower() for word in _NAME_PART.findall(label)]
    return words if words and words[0] not in MODIFIER_PREFIXES else []


def _has_boilerplate_words(words: list[str], in_content: bool) -> bool:
    is_page_header = (
        "header" in words and not in_content and CONTENT_WORDS.isdisjoint(words)
    )
    return is_page_header or not BOILERPLATE_WORDS.isdisjoint(words)


class _BlockParser:
    """Tracks the stack of open elements, implicitly closing unclosed tags as a browser would."""

    def __init__(self, wrapper: int = 0) -> None:
        self.wrapper = wrapper
        self.furniture_names = [""]
        self.blocks: list[Block] = []
        self.stack = [_Element()]
        self.n_open: dict[str, int] = defaultdict(int)
        self.n_articles = 0
        self.holder = self.stack[0]
        self.gap: list[tuple[str, bool]] = []
        self.inline_tags: list[str] = []
        self.texts: list[str] = []
        self.link_chars = 0
        self.shared_areas = 0

    def read(self, parts: list[str]) -> list[Block]:
        self.add_text(parts[0])
        for slash, name, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6)), strict=True
        ):
            if slash:
                self.close(name.lower())
            elif name:
                self.open(name.lower(), attributes)
            if text:
                self.add_text(text)
        self.end_block()
        return self.blocks

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.close("p")
            if name in IMPLICITLY_CLOSED_ELEMENTS and self.stack[-1].block_name == name:
                self.close(name)
        parent = self.stack[-1]
        kind = _classify_start_tag(
            name, attributes, parent.in_main or parent.article > 0
        )
        self.n_articles += kind == "article"
        boilerplate_id = 0 if kind == "main" else parent.furniture
        if kind == "furniture" and not boilerplate_id:
            next_id = len(self.furniture_names)
            self.furniture_names.append(name)
            boilerplate_id = 0 if next_id == self.wrapper else next_id
        element = _Element(
            name,
            boilerplate_id,
            parent.article or (self.n_articles if kind == "article" else 0),
            parent.in_main or kind == "main",
            parent.in_link or name == "a",
            name if name in BLOCKS else parent.block_name,
            parent.n_areas + (name in AREAS and not parent.in_story),
            parent.in_story or kind == "story",
        )
        if (
            name not in VOID_ELEMENTS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self.stack.append(element)
            self.n_open[name] += 1
        self._add_tag(element)

    def close(self, name: str) -> None:
        if name == "br":
            self.add_text(" ")
        while self.n_open[name]:
            element = self.stack.pop()
            self.n_open[element.name] -= 1
            self._add_tag(element, closing=True)
            if element.name == name:
                break

    def _add_tag(self, element: _Element, closing: bool = False) -> None:
        if element.name in BLOCKS:
            self.end_block()
            name = "div" if element.name in CONTAINERS else element.name
            name = HEADING_END if closing and name in HEADINGS else name
            self.gap.append((name, element.furniture > 0))
        elif element.furniture == self.holder.furniture:
            self.inline_tags.append(element.name)
            if element.name == "br":
                self.texts.append(" ")

    def add_text(self, text: str) -> None:
        element = self.stack[-1]
        if element.furniture and not self.holder.furniture:
            return
        if self.holder.furniture and not element.furniture:
            self.end_block()
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        self.texts.append(text)
        self.link_chars += len(text.strip()) if element.in_link else 0

    def end_block(self) -> None:
        if words := "".join(self.texts).split():
            text, parent = " ".join(words), self.holder
            content = text, len(words), self.link_chars / len(text)
            context = (
                parent.furniture,
                parent.article,
                parent.in_main,
                parent.block_name,
            )
            block = Block(
                self.gap, self.inline_tags, *content, *context, self.shared_areas
            )
            self.blocks.append(block)
            self.gap, self.shared_areas = [], parent.n_areas
        self.holder, self.inline_tags, self.texts, self.link_chars = (
            self.stack[-1],
            [],
            [],
            0,
        )
        self.shared_areas = min(self.shared_areas, self.holder.n_areas)
