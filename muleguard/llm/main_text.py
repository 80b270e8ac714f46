"""The main text of web pages, by a minimum cut between text and boilerplate.

A page is a row of text blocks. A classifier reads a block's tags, class names,
length and links; what it says becomes the cost of calling the block content or
boilerplate: the capacities of its edges to the source and to the sink. It is
fitted on pages that mark their article as such. Neighbouring blocks, and blocks
under one parent, are tied by edges whose capacity falls with their distance in
the page's tree. The maximum flow cuts the cheapest set of edges, so a short
paragraph between long ones stays with them.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.tables import read_table

#: Elements whose content is not text to read. Of a head all that can be text is in such elements.
RAW = set("script style noscript template textarea title svg math iframe object canvas audio video select".split())
#: Those that hold code: never closed, they reach to the end of the page, as in browsers.
CODE = {"script", "style"}
#: Elements that stand within a line; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q "
             "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an unclosed element of the same kind ends at.
SELF_ENDING = set("p li dt dd tr td th option".split())
ARTICLE = {"article", "main"}
PAGE_PARTS = set("nav header footer aside form menu dialog button fieldset".split())
#: Words in class, id and role that mark boilerplate, and those that mark content.
NOISE = set("ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner nav navbar "
            "navigation menu breadcrumb breadcrumbs sidebar aside header masthead footer cookie cookies consent gdpr "
            "notice notices alert popup modal overlay newsletter subscribe subscription signup login related "
            "recommended share sharing social comment comments reply replies disqus widget pagination pager toolbar "
            "complementary contentinfo search form copyright legal".split())
CONTENT = set("article content main story post entry body text".split())
#: Of the noise words, those that name a part of an article when they stand beside a content word.
SHARED = {"header", "banner", "text"}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z][^>]*>|<[!?/][^>]*>", re.I | re.S)
ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: What the elements around a block say of it, in units of log odds for boilerplate.
IN_PART, IN_ARTICLE, IN_CONTENT = 6.0, -4.0, -2.0
#: Log odds for boilerplate of: any block, every ten words up to thirty, being all link,
#: standing in a part marked as boilerplate, and in one marked as content. The fit starts from these.
WEIGHTS = (1.0, -1.0, 3.0, IN_PART, IN_CONTENT)
#: Marked pages that the classifier is fitted on, and the longest ones used for it, in characters.
MOST_PAGES, LONGEST_EXAMPLE = 400, 500_000
#: The starting weights count as much as so many blocks.
TRUST = 20.0
#: Capacity between neighbouring blocks under one parent; it halves with every step apart in the tree.
TIE = 1.0


@dataclass
class Block:
    path: tuple[int, ...]
    evidence: float
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _evidence(before: float, tag: str, attributes: str) -> float:
    """What an element adds to what is known from the elements around it."""
    if tag in ("html", "head", "body"):
        return before
    words = {w for m in MARKS.findall(attributes) for w in re.findall("[a-z]+", m.lower())} if attributes else set()
    noise = words & NOISE
    if noise and not (words & CONTENT and noise <= SHARED):
        return IN_PART
    if tag in PAGE_PARTS and not (tag == "header" and before < 0):
        return IN_PART
    if tag in ARTICLE:
        return IN_ARTICLE
    return min(before, IN_CONTENT) if words & CONTENT and before <= 0 else before


def blocks_of(page: str, articles: bool = True) -> list[Block]:
    """The page's text blocks in page order; unclosed and stray tags are tolerated.

    Without ``articles``, elements that mark the article say nothing.
    """
    stack, blocks, now, elements, links = [("", 0, 0.0)], [], None, 0, 0

    def add(text: str) -> None:
        nonlocal now
        text = html.unescape(text)
        if now is None:
            if not text.strip():
                return
            now = Block(tuple(n for t, n, _ in stack if t not in INLINE), stack[-1][2])
            blocks.append(now)
        now.pieces.append(text)
        now.linked += len(text) if links else 0

    at, unclosed = 0, set()
    while found := TOKEN.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not found["end"] and tag not in unclosed:
                if end := ENDS[tag].search(page, at):
                    at = end.end()
                elif tag in CODE:
                    at = len(page)
                else:  # the page goes on after the tag
                    unclosed.add(tag)
            continue
        if tag == "br":
            add(" ")
        elif tag not in INLINE:
            now = None
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                links -= sum(t == "a" for t, _, _ in stack[depth:])
                del stack[depth:]
        elif tag not in VOID and not found["attributes"].endswith("/"):
            if tag not in INLINE:  # a new block ends open inline elements and an open paragraph
                while stack[-1][0] in INLINE or stack[-1][0] == "p" or stack[-1][0] == tag and tag in SELF_ENDING:
                    links -= stack.pop()[0] == "a"
            elements += 1
            said = _evidence(stack[-1][2], tag if articles or tag not in ARTICLE else "div", found["attributes"])
            stack.append((tag, elements, said))
            links += tag == "a"
    if at < len(page):
        add(page[at:])
    return blocks


def smallest_cut(costs: list[tuple[float, float]], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source. ``costs`` are each node's capacities from
    the source and to the sink, ``ties`` those between two nodes, both ways.

    All shortest paths with room are filled together before longer ones are sought.
    """
    source, sink = len(costs), len(costs) + 1
    edges, ends, room = [[] for _ in range(len(costs) + 2)], [], []  # edge e ^ 1 is edge e turned round

    def connect(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(ends))
        edges[b].append(len(ends) + 1)
        ends.extend((b, a))
        room.extend((there, back))

    for i, (a, b) in enumerate(costs):  # the smaller of the two flows through at once
        connect(*((source, i) if a > b else (i, sink)), abs(a - b), 0.0)
    for (i, j), capacity in ties.items():
        connect(i, j, capacity, capacity)
    while True:
        steps, reached = {source: 0}, [source]
        for i in reached:
            for e in edges[i]:
                if room[e] > 1e-9 and ends[e] not in steps:
                    steps[ends[e]] = steps[i] + 1
                    reached.append(ends[e])
        if sink not in steps:
            return [i in steps for i in range(len(costs))]
        tried, path, i = [0] * len(edges), [], source
        while True:
            if i == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                i = ends[path[full] ^ 1]
                del path[full:]
            elif tried[i] < len(edges[i]):
                e = edges[i][tried[i]]
                if room[e] > 1e-9 and steps.get(ends[e]) == steps[i] + 1:
                    path.append(e)
                    i = ends[e]
                else:
                    tried[i] += 1
            elif path:
                i = ends[path.pop() ^ 1]
                tried[i] += 1
            else:
                break


def block_features(block: Block, text: str) -> tuple[float, ...]:
    """What ``WEIGHTS`` weigh."""
    return (1.0, min(text.count(" ") / 10, 3.0), min(1.0, block.linked / len(text)),
            float(block.evidence == IN_PART), float(block.evidence == IN_CONTENT))


def fit_weights(pages: list[str]) -> tuple[float, ...]:
    """Logistic regression over the blocks of pages with an article element, which is
    hidden from it; without such pages the starting weights stay."""
    rows, boilerplate = [], []
    for page in pages:
        marked = [b.evidence == IN_ARTICLE for b in blocks_of(page)]
        for block, content in zip(blocks_of(page, articles=False), marked):
            if any(marked) and (text := block.text):
                rows.append(block_features(block, text))
                boilerplate.append(not content)
    start = weights = np.array(WEIGHTS)
    x, y = np.array(rows).reshape(-1, len(start)), np.array(boilerplate, float)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + TRUST * (weights - start)
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + TRUST * np.eye(len(start)), slope)
    return tuple(weights.tolist())


def main_text(page: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    """The content blocks of a page, joined by one space; null and empty pages have none.

    A page on which nothing looks like content, such as a single short line, is
    content but for its marked boilerplate and its links.
    """
    blocks = [(b, t) for b in blocks_of(page or "") if (t := b.text)]
    costs, ties, last = [], defaultdict(float), {}
    for i, (block, text) in enumerate(blocks):
        odds = sum(w * x for w, x in zip(weights, block_features(block, text))) + IN_ARTICLE * (block.evidence == IN_ARTICLE)
        costs.append((math.log1p(math.exp(-odds)), math.log1p(math.exp(odds))))  # of calling it boilerplate, and content
        if i:
            before = blocks[i - 1][0].path
            common = next((k for k, (a, b) in enumerate(zip(before, block.path)) if a != b), min(len(before), len(block.path)))
            ties[i - 1, i] += TIE / 2 ** max(len(before) + len(block.path) - 2 * common - 2, 0)
        parent = block.path[:-1]
        if parent in last and last[parent] < i - 1:
            ties[last[parent], i] += TIE / 2
        last[parent] = i
    kept = smallest_cut(costs, ties)
    if not any(kept):
        kept = [b.evidence != IN_PART and b.linked < len(t) for b, t in blocks]
    return " ".join(text for (_, text), keep in zip(blocks, kept) if keep)


def learn_weights(pages: DataFrame, page: str) -> tuple[float, ...]:
    """Fits the classifier on up to ``MOST_PAGES`` pages that have an article element, chosen by hash."""
    marked = pages.where(F.col(page).rlike("(?i)<(article|main)[ >]") & (F.length(page) <= LONGEST_EXAMPLE))
    chosen = marked.select(F.xxhash64(page).alias("h"), F.col(page).alias("page")).orderBy("h", "page").limit(MOST_PAGES)
    return fit_weights([r.page for r in chosen.collect()])


def main_text_of(page: str, weights: tuple[float, ...] = WEIGHTS) -> Column:
    """The main text of a column of pages."""
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, weights) for p in pages], dtype=object)
    return extracted(page)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every row of the table ``pages``; an empty table gives an empty result."""
    pages = read_table(spark, base_dir, "pages")
    return (pages.select("page_id", "url", main_text_of("html", learn_weights(pages, "html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
