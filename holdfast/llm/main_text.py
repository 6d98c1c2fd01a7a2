"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative ones, and a linear scan finds the span with the highest
sum. If ``p`` is the probability that a token of a given kind is content, a word scores
``-log(1 - p)`` and a tag ``log(p)``. Probabilities are estimated from labelled pages, where the
publisher or an annotator has wrapped the content in an ``<article>``.

A token's kind includes its zone, and the available zones depend on how informative the markup is.
Each labelled page is therefore counted in three views: ``inside`` or ``outside`` the article;
in the ``headline`` area or ``elsewhere``, ignoring the article label; and entirely ``unmarked``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.llm.columns import text_of
from holdfast.llm.html_blocks import Block, parse_blocks
from holdfast.llm.workers import Batches, map_batches, map_partitions

INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
HEADLINE, ELSEWHERE = "headline", "elsewhere"
VIEW_OF = {INSIDE: 0, OUTSIDE: 0, HEADLINE: 1, ELSEWHERE: 1, UNMARKED: 2}
WORD = "#word"
# All other inline elements share one token kind, which bounds the number of weights.
INLINE_KINDS = frozenset(
    ["a", "b", "br", "code", "em", "i", "img", "input", "label", "strong"]
)
MIN_PROBABILITY = 0.001
# Prior probability that a token is content, by zone.
PRIOR_PROBABILITY = {
    INSIDE: 1 - MIN_PROBABILITY,
    HEADLINE: 0.9,
    UNMARKED: 0.5,
    ELSEWHERE: 0.1,
    OUTSIDE: MIN_PROBABILITY,
}
PRIOR_PROBABILITY_NEAR_LINKS = 0.1
# An <article> with no h1 and less than this fraction of the page's words is treated as a teaser.
MIN_ARTICLE_SHARE = 0.2


class TokenKind(NamedTuple):
    """A word marker or tag name, its zone, and whether it is in or next to a link-heavy block."""

    token: str
    zone: str
    by_links: bool

    @property
    def prior(self) -> float:
        """Prior probability of being content; low near links unless the markup says otherwise."""
        use_link_prior = self.by_links and self.zone in (HEADLINE, UNMARKED)
        return (
            PRIOR_PROBABILITY_NEAR_LINKS
            if use_link_prior
            else PRIOR_PROBABILITY[self.zone]
        )


@dataclass(frozen=True)
class TokenWeights:
    """Scores for the token kinds observed in the labelled pages."""

    learned: Mapping[TokenKind, float]

    def of(self, kind: TokenKind) -> float:
        """Return the learned score, falling back to the score of the kind's prior."""
        return self.learned.get(kind) or _score(kind, kind.prior)


def _score(kind: TokenKind, probability: float) -> float:
    probability = min(max(probability, MIN_PROBABILITY), 1 - MIN_PROBABILITY)
    return -math.log(1 - probability) if kind.token == WORD else math.log(probability)


def fit_weights(pages: DataFrame) -> TokenWeights:
    """Fit token weights on the labelled pages in the ``html`` column, ignoring unlabelled pages.

    Content and boilerplate get equal class weight, regardless of class imbalance.
    """

    def count_partition_tokens(batches: Batches) -> Batches:
        totals: Counter[tuple[TokenKind, bool]] = Counter()
        for html in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            _count_tokens(parse_blocks(html), totals)
        if totals:
            columns = zip(
                *((*kind, label, n) for (kind, label), n in totals.items()), strict=True
            )
            yield pa.record_batch(
                list(map(pa.array, columns)), [*TokenKind._fields, "content", "n"]
            )

    schema = "token string, zone string, by_links boolean, content boolean, n long"
    counts = map_partitions(
        pages.select(text_of("html").alias("html")), count_partition_tokens, schema
    )
    content_sum = F.sum(col("n") * col("content").cast("long"))
    rows = (
        counts.groupBy(*TokenKind._fields)
        .agg(content_sum, F.sum("n") - content_sum)
        .collect()
    )

    content_totals = Counter()
    boilerplate_totals = Counter()
    for _, zone, _, n_content, n_boilerplate in rows:
        content_totals[VIEW_OF[zone]] += n_content
        boilerplate_totals[VIEW_OF[zone]] += n_boilerplate
    weights = {}
    for token, zone, near_links, n_content, n_boilerplate in rows:
        view = VIEW_OF[zone]
        rates = n_content / (content_totals[view] or 1), n_boilerplate / (
            boilerplate_totals[view] or 1
        )
        n_tokens, kind = n_content + n_boilerplate, TokenKind(token, zone, near_links)
        probability = (n_tokens * rates[0] / sum(rates) + kind.prior) / (n_tokens + 1)
        weights[kind] = _score(kind, probability)
    return TokenWeights(weights)


def main_text(html: Column | str, weights: TokenWeights) -> Column:
    """Return the text of each page's highest-scoring span, with blocks joined by a single space.

    Scripts, styles and comments are always excluded, and boilerplate such as ads is removed even
    within the span. Ties go to the first span. Null, empty and textless pages return an empty
    string, and malformed HTML is parsed on a best-effort basis.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(page, weights) for page in pages.to_pylist()], pa.string()
        )

    return map_batches(extract_batch, "string", text_of(html))


def extract_text(html: str, weights: TokenWeights) -> str:
    """Extract the main text from a single page."""
    blocks = _remove_boilerplate(parse_blocks(html))
    runs = _token_runs(blocks, _assign_zones(blocks))
    start, end = max_sum_span(
        [sum(weights.of(kind) * n for kind, n in run) for run in runs]
    )
    return " ".join(block.text for block in blocks[start // 2 : end // 2])


def max_sum_span(scores: Sequence[float]) -> tuple[int, int]:
    """Return the start and end of the first maximum-sum subarray; empty if no sum is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span, best_sum = (start, end), running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_span


def _remove_boilerplate(blocks: Sequence[Block]) -> list[Block]:
    clean_blocks, gap = [], []
    for block in blocks:
        gap += [
            (name, False) for name, is_boilerplate in block.gap if not is_boilerplate
        ]
        if not block.furniture:
            clean_blocks.append(block if gap == block.gap else replace(block, gap=gap))
            gap = []
    return clean_blocks


def _find_main_article(blocks: Sequence[Block]) -> int | None:
    """Return the id of the non-teaser article with the most words, or None if there is none."""
    word_counts: Counter[int] = Counter()
    for block in blocks:
        word_counts[block.article] += block.n_words
    ids_with_h1 = {block.article for block in blocks if block.is_top_heading}
    min_words = MIN_ARTICLE_SHARE * word_counts.total()
    candidates = [
        i
        for i in word_counts
        if i and (i in ids_with_h1 or word_counts[i] >= min_words)
    ]
    return max(candidates, key=word_counts.get, default=None)


def _assign_zones(blocks: Sequence[Block]) -> list[str]:
    if main_article_id := _find_main_article(blocks):
        return [
            INSIDE if block.article == main_article_id else OUTSIDE for block in blocks
        ]
    if any(block.in_main for block in blocks):
        return list(map(_zone_by_main, blocks))
    return _zones_by_headline(blocks) or [UNMARKED] * len(blocks)


def _zone_by_main(block: Block) -> str:
    if not block.in_main:
        return OUTSIDE
    return HEADLINE if block.by_headline else UNMARKED


def _zones_by_headline(blocks: Sequence[Block]) -> list[str] | None:
    zones = [HEADLINE if block.by_headline else ELSEWHERE for block in blocks]
    return zones if HEADLINE in zones else None


def _token_runs(
    blocks: Sequence[Block], zones: Sequence[str]
) -> Iterator[list[tuple[TokenKind, int]]]:
    """Yield two lists of (kind, count) pairs per block: its preceding tags, then its own tokens."""
    prev_zone, prev_link_heavy = None, False
    for block, zone in zip(blocks, zones, strict=True):
        link_heavy = block.mostly_links
        gap_zone = zone if prev_zone in (zone, None) else OUTSIDE
        yield [
            (TokenKind(name, gap_zone, link_heavy or prev_link_heavy), 1)
            for name, _ in block.gap
        ]
        inline_names = (
            name if name in INLINE_KINDS else "span" for name in block.inline_tags
        )
        tags = [(TokenKind(name, zone, link_heavy), 1) for name in inline_names]
        yield [(TokenKind(WORD, zone, link_heavy), block.n_words), *tags]
        prev_zone, prev_link_heavy = zone, link_heavy


def _count_tokens(
    page_blocks: Sequence[Block], totals: Counter[tuple[TokenKind, bool]]
) -> None:
    """Add a labelled page's token counts to ``totals``.

    Tags between blocks count as content only if both adjacent blocks are content.
    """
    clean_blocks = _remove_boilerplate(page_blocks)
    if not (main_article_id := _find_main_article(clean_blocks)):
        return
    views = [
        (clean_blocks, _assign_zones(clean_blocks)),
        (page_blocks, [UNMARKED] * len(page_blocks)),
    ]
    if headline_zones := _zones_by_headline(clean_blocks):
        views.append((clean_blocks, headline_zones))
    for blocks, zones in views:
        runs = _token_runs(blocks, zones)
        prev_is_content = False
        for index, block in enumerate(blocks):
            is_content = block.article == main_article_id and not block.furniture
            gap_tokens, block_tokens = next(runs), next(runs)
            # Skip the tags before the first text block, since no span can include them.
            for kind, n in gap_tokens if index else ():
                totals[kind, is_content and prev_is_content] += n
            for kind, n in block_tokens:
                totals[kind, is_content] += n
            prev_is_content = is_content
