"""The main text of web pages, cut free from menus, adverts and the like.

A page becomes a row of text blocks. What a block's markup says, and how much
it reads like text by a trained classifier, are its costs of being left out or
kept. Blocks that stand next to each other or in one element pay for being
parted. The cheapest labelling of all blocks is a minimum cut, found by maximum
flow.

The classifier sees a block's length, links and last character only. It learns
from pages that mark their main part: that part is text, navigation is not. So
pages without such marks are judged by what the others teach. Adverts, comments
and footers read like text and only their markup tells, so they teach nothing.

What speaks against an element mustn't cost a page its whole text where that
element is a wrapper around the page, such as a form or a "content-sidebar-wrap".
So the body and the main part are not judged by their names or by what they
stand in. Forms, and articles within such an element, are pardoned where they
hold more text than the page has outside.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_SKIP = "script|style|noscript|template|textarea|select|button|svg|iframe|object"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<head\b[^>]*>.*?(?:</head\s*>|(?=<body\b)|\Z)|<({_SKIP})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden\b|display\s*:\s*none", re.I)
# A page has one element of this role or id, whatever else the element is called.
_MAIN = re.compile(r"(?<![\w-])(?:id|role)\s*=\s*[\"']?(?:content|main|main-content)(?![\w-])", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside blockquote body center details dialog div dl fieldset figure footer form header "
                        "main menu nav ol section table tbody td th tr ul".split())
_FOR = frozenset("article main".split())
_AGAINST = frozenset("aside dialog footer form menu nav".split())
_NAMES_FOR = frozenset("article content entry main post story".split())
_NAMES_AGAINST = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                           "disqus footer masthead menu nav navbar navigation newsletter notice popup promo related "
                           "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

FOR, AGAINST = 40, 100
# Against text outside the marked main part, where that part holds most of a page's text.
OUTSIDE = 40
# The classifier's log-odds as costs: so much for each unit, and the most units.
UNIT, MOST_UNITS = 10, 3
# Less together, on both sides of a block, than the classifier can say for it.
SAME_ELEMENT, NEXT_TO = 8, 2

# Pages that the classifier learns from, about.
TRAIN_PAGES = 20_000
# Weights of a block's traits before any page is seen: one, linked eighths, doublings of length, whether a sentence ends it.
PRIOR = (-0.5, -0.75, 0.4, 0.5)
# What either kind of block weighs in learning, in blocks, against the prior.
EVIDENCE = 20.0


@dataclass
class Block:
    """Text between two block-level tags, with the element it stands in."""

    text: str
    element: int
    keep: int
    drop: int
    linked: int = 0
    wrapped: bool = False
    navigation: bool = False

    def traits(self) -> tuple[int, int, int, int]:
        """What the classifier sees, as small whole numbers."""
        return 1, self.linked, len(self.text).bit_length(), self.text.rstrip("\"'”’»)")[-1:] in tuple(".!?…:;。！？")


@dataclass
class _Open:
    """An open element; ``wrapped`` if what speaks against its text may be a wrapper around the page."""

    tag: str
    number: int
    keep: int = 0
    drop: int = 0
    wrapped: bool = False
    hidden: bool = False
    in_article: bool = False
    navigation: bool = False


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    open: list[_Open] = field(default_factory=lambda: [_Open("", 0)])
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            inside = self.open[-1]
            linked = min(8, 8 * self.link_chars // len(text))
            self.blocks.append(Block(text, inside.number, inside.keep, inside.drop, linked, inside.wrapped, inside.navigation))
        self.parts, self.link_chars = [], 0


def _opened(tag: str, attributes: str, inside: _Open, number: int) -> _Open:
    """What an element says about its text, on top of what its surroundings say."""
    new = _Open(tag, number, inside.keep, inside.drop, inside.wrapped, inside.hidden, inside.in_article,
                inside.navigation or tag in ("nav", "menu"))
    if tag == "body":
        return new
    names = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())} if attributes else set()
    if inside.hidden or _HIDDEN.search(attributes):
        new.drop, new.wrapped, new.hidden = AGAINST, False, True
    elif tag == "main" or tag not in _AGAINST and _MAIN.search(attributes):
        new.keep, new.drop, new.wrapped, new.in_article = FOR, 0, False, True
    elif tag in _AGAINST or names & _NAMES_AGAINST or tag == "header" and not inside.keep:
        new.wrapped = tag == "form" and not names & _NAMES_AGAINST and (inside.wrapped or not inside.drop)
        new.drop = AGAINST
    elif tag in _FOR or names & _NAMES_FOR:
        new.keep = FOR
        if tag == "article":
            new.wrapped = inside.wrapped or inside.drop > 0 and not inside.in_article
            new.in_article = True
    return new


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, with their costs."""
    page, at, in_link, number = _Page(), 0, False, 0
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            page.parts.append(html[at:m.start()])
            page.link_chars += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            page.parts.append(" ")
        elif tag in _INLINE:
            in_link = not m[2] if tag == "a" else in_link
        elif tag:
            page.end_block()
            if tag not in _CONTAINERS:
                continue
            if not m[2]:
                number += 1
                page.open.append(_opened(tag, m[4], page.open[-1], number))
            elif any(o.tag == tag for o in page.open):
                while page.open.pop().tag != tag:
                    pass
    page.parts.append(html[at:])
    page.end_block()
    wrapped = [b for b in page.blocks if b.wrapped]
    if sum(len(b.text) for b in wrapped) > sum(len(b.text) for b in page.blocks if b.drop < AGAINST):
        for block in wrapped:
            block.drop -= AGAINST
    return page.blocks


def _costs(blocks: list[Block], weights: tuple[float, ...]) -> list[int]:
    """What speaks for each block, less what speaks against it."""
    judged = [b for b in blocks if b.drop < AGAINST]
    marked = sum(len(b.text) for b in judged if b.keep)
    outside = OUTSIDE if 2 * marked > sum(len(b.text) for b in judged) else 0
    costs = []
    for block in blocks:
        odds = sum(w * t for w, t in zip(weights, block.traits()))
        costs.append(block.keep - block.drop - (0 if block.keep else outside) + round(UNIT * max(-MOST_UNITS, min(MOST_UNITS, odds))))
    return costs


def minimum_cut(gain: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source's side.

    ``gain`` is what the source may send into a node less what the sink takes
    from it; ``edges`` are ``(a, b, capacity)`` in both directions.
    """
    left = list(gain)
    near: list[dict[int, int]] = [{} for _ in gain]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0) + capacity
        near[b][a] = near[b].get(a, 0) + capacity
    kept = [False] * len(gain)
    for source in range(len(gain)):
        while left[source] > 0 and not kept[source]:
            came, queue, end = {source: source}, deque([source]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, capacity in near[a].items():
                    if capacity > 0 and b not in came and not kept[b]:
                        came[b] = a
                        if left[b] < 0:
                            end = b
                            break
                        queue.append(b)
            if end < 0:  # nothing more leaves these nodes, now or later
                for a in came:
                    kept[a] = True
                break
            path, b = [], end
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[source], -left[end], *(near[a][b] for a, b in path))
            for a, b in path:
                near[a][b] -= flow
                near[b][a] += flow
            left[source] -= flow
            left[end] += flow
    return kept


def main_text(html: str | None, weights: tuple[float, ...] = PRIOR) -> str:
    """The page's main text, one line per block; empty if there is none."""
    blocks = page_blocks(html or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if block.element in last:
            edges.append((last[block.element], i, SAME_ELEMENT))
        last[block.element] = i
    kept = minimum_cut(_costs(blocks, weights), edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def fit_weights(traits: np.ndarray, is_text: np.ndarray, times: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic classifier, drawn towards ``PRIOR``; both kinds of blocks weigh the same.

    If only one kind was seen there is nothing to tell apart, and the prior stays.
    """
    if is_text.all() or not is_text.any():
        return PRIOR
    times = EVIDENCE * times / np.where(is_text, times[is_text].sum(), times[~is_text].sum())
    prior = np.array(PRIOR)
    weights = prior.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(traits @ weights, -30, 30)))
        slope = traits.T @ (times * (is_text - chance)) - (weights - prior)
        bend = (traits.T * (times * chance * (1 - chance))) @ traits + np.eye(len(prior))
        weights += np.linalg.solve(bend, slope)
    return tuple(weights.tolist())


def learn_weights(pages: DataFrame, train_pages: int = TRAIN_PAGES) -> tuple[float, ...]:
    """Train the classifier on about ``train_pages`` of ``(page_id, html)``, or on all if there are fewer.

    Spark counts the blocks of each kind by their few possible traits; only these counts reach the driver.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*b.traits()[1:], not b.navigation) for html in batch.column("html") for b in page_blocks(html.as_py() or "")
                    if b.navigation or b.keep and b.drop < AGAINST]
            if rows:
                linked, length, ended, is_text = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(map(int, c), pa.int32()) for c in (linked, length, ended, is_text)],
                                                 ["linked", "length", "ended", "is_text"])

    share = train_pages / max(train_pages, pages.count())
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000).select("html")
    names = ["linked", "length", "ended", "is_text"]
    seen = drawn.mapInArrow(look, ", ".join(f"{n} int" for n in names)).groupBy(*names).count().collect()
    found = np.array(sorted(map(tuple, seen)), dtype=float).reshape(-1, 5)
    return fit_weights(np.column_stack([np.ones(len(found)), found[:, :3]]), found[:, 3] > 0, found[:, 4])


def extract_main_text(pages: DataFrame, weights: tuple[float, ...] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``(page_id, url, html)``; null html gives an empty text.

    Without ``weights`` the classifier is trained on the pages themselves.
    """
    weights = weights or learn_weights(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), weights) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
