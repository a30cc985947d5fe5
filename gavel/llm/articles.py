"""The main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Each element becomes a vector of features: the density of its subtree, words in its
attributes, its depth and its place among its siblings.  Boosted trees score how
likely it holds main text, and decoding over the whole tree picks the best set of
elements in which nothing is kept inside something that is dropped.

The trees learn from pages that mark their article themselves (``<article>``,
``<main>``), and from text that returns on other pages of the same host, which is no
article wherever it stands.  Each of these pages is also learned with its mark hidden,
and what stands outside of the article as if it stood within and had no name, so that
the model carries over to pages without marks and to menus without names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.batches import with_text_columns
from gavel.session import checkpoint_root

TRAINING_HOSTS, PAGES_PER_HOST = 40, 10  # about so many pages, by hash, are learned from
RETURNING = 3  # pages of a host that share a text which belongs to the host and not to an article
TREES, DEPTH = 12, 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style template noscript head title svg iframe object select button textarea canvas audio video annotation".split())
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script template noscript noframes".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
INLINE |= frozenset("math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mpadded menclose mfenced".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd dt td th li".split())
FRAME = frozenset("nav footer aside form header menu dialog".split())
MAIN = frozenset(("article", "main"))
GOOD_WORDS = frozenset("article articlebody body content entry main post story text".split())
COMMENT_WORDS = frozenset("comment comments reply replies".split())
BAD_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply replies rss search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
UNDER_MAIN, IS_MAIN, FRAMED, GOOD, BAD, DEPTH_AT = 0, 1, 2, 3, 4, 5
FEATURES = 17


class Node:
    """One element: its parent's number, what its start tag says, and sums over its subtree."""

    __slots__ = ("tag", "parent", "depth", "main", "framed", "good", "bad", "under", "chars", "linked", "stops", "nodes", "prose", "children", "index", "story")

    def __init__(self, tag: str, parent: int, above: Node | None, words: set[str]):
        self.tag, self.parent = tag, parent
        self.depth = above.depth + 1 if above else 0
        self.main = (tag in MAIN or "articlebody" in words) and not words & COMMENT_WORDS
        self.framed = tag in FRAME
        self.bad = bool(words & BAD_WORDS) and tag not in ("html", "body", "main", "article")
        self.good = bool(words & GOOD_WORDS)
        self.under = bool(above and (above.under or above.main))
        # Whether the page's own story may be in here: its heading, or what is marked as main text and no comment.
        self.story = tag in ("h1", "main") or tag == "article" and not words & COMMENT_WORDS
        self.chars = self.linked = self.stops = self.prose = self.children = 0
        self.nodes = 1
        self.index = above.children if above else 0


class PageParser(HTMLParser):
    """Elements in page order, and pieces of text with their element and block number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, None, set())]
        self.open = [0]
        self.silent: list[str] = []
        self.block = self.link = 0
        self.texts: list[tuple[int, int, str]] = []

    def _only_head_open(self) -> bool:
        """Whether nothing but the head silences: its end tag is optional, so what cannot stand in it ends it."""
        return bool(self.silent) and set(self.silent) == {"head"}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD and self._only_head_open():
            self.silent.clear()
        if self.silent:
            if tag in SILENT or tag == "noframes":
                self.silent.append(tag)
            return
        if tag in SILENT:
            self.silent.append(tag)
            return
        if tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        if tag in VOID or tag in ("html", "body") and any(self.nodes[i].tag == tag for i in self.open):
            return
        if tag not in INLINE:
            self.block += 1
            self._close_implied("li" if tag == "li" else "p")
        words = {w for name, value in attrs if name in ("class", "id", "role", "itemprop") for w in re.split(r"[^a-z]+", (value or "").lower())}
        above = self.open[-1]
        self.nodes.append(Node(tag, above, self.nodes[above], words))
        self.nodes[above].children += 1
        self.open.append(len(self.nodes) - 1)
        self.link += tag == "a"

    def _close_implied(self, tag: str) -> None:
        """An open paragraph ends where the next block starts, and a list item at the next item of its list."""
        for at in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[at]].tag
            if name == tag:
                self._close(at)
            if name not in INLINE and name != "p":
                return

    def _close(self, at: int) -> None:
        self.link -= sum(self.nodes[i].tag == "a" for i in self.open[at:])
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
            elif tag in ("html", "body") or tag == "head":
                self.silent.clear()
            return
        if tag not in INLINE:
            self.block += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[at]].tag == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if data.strip() and self._only_head_open():
            self.silent.clear()
        if self.silent:
            return
        self.texts.append((self.open[-1], self.block, data))
        node = self.nodes[self.open[-1]]
        size = len(data.strip())
        node.chars += size
        node.linked += size if self.link else 0
        node.stops += data.count(".") + data.count(",")
        node.prose += size if node.tag in PROSE else 0


def parse_page(html: str | None) -> PageParser:
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    for node in reversed(parser.nodes[1:]):
        above = parser.nodes[node.parent]
        for name in ("chars", "linked", "stops", "nodes", "prose"):
            setattr(above, name, getattr(above, name) + getattr(node, name))
        above.story |= node.story
    for node in parser.nodes[1:]:
        above = parser.nodes[node.parent]
        # Names such as "no-sidebar" and a form around the page say nothing about the story inside;
        # but what stands in a menu or notice belongs to it.
        node.bad = node.bad and not node.story or above.bad
        node.framed = node.framed and not (node.story and node.tag == "form") or above.framed
    return parser


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row for each element; the places of the first six columns are named above."""
    rows = []
    for n in nodes:
        above = nodes[n.parent] if n.parent >= 0 else n
        chars = max(n.chars, 1)
        place = (n.under, n.main, n.framed, n.good, n.bad, n.depth)
        kind = (n.tag in PROSE, n.tag in INLINE)
        density = (np.log1p(n.chars), n.linked / chars, n.stops / chars, np.log1p(n.nodes), n.chars / n.nodes, n.prose / chars)
        siblings = (n.chars / max(above.chars, 1), n.index, above.children)
        rows.append((*place, *kind, *density, *siblings))
    return np.array(rows, np.float64)


def page_lines(page: PageParser) -> dict[int, str]:
    """The text of each block."""
    blocks: dict[int, list[str]] = {}
    for _, block, text in page.texts:
        blocks.setdefault(block, []).append(text)
    return {block: line for block, parts in blocks.items() if (line := " ".join("".join(parts).split()))}


def training_rows(htmls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of pages of one host that mark their article; nothing for others.

    An element counts as main if it holds the article or stands in it, unless
    nearly all of its text returns on other pages.
    """
    pages = [page for page in map(parse_page, htmls) if any(node.main for node in page.nodes)]
    lines = [page_lines(page) for page in pages]
    shared = Counter(line for own in lines for line in set(own.values()))
    rows, labels = [np.empty((0, FEATURES))], [np.empty(0)]
    for page, own in zip(pages, lines, strict=True):
        nodes = page.nodes
        holds, returning = np.array([n.main and n.chars > 0 for n in nodes]), np.zeros(len(nodes))
        for node, block, text in page.texts:
            returning[node] += len(text.strip()) * (shared[own.get(block, "")] >= RETURNING)
        for i in range(len(nodes) - 1, 0, -1):
            holds[nodes[i].parent] |= holds[i]
            returning[nodes[i].parent] += returning[i]
        label = (holds | np.array([n.under for n in nodes])) & (returning <= 0.8 * np.array([n.chars for n in nodes]))
        marked = node_features(nodes)
        hidden, nameless = marked.copy(), marked[~label]
        hidden[:, [UNDER_MAIN, IS_MAIN, GOOD]] = 0
        inserted = nameless.copy()
        inserted[:, UNDER_MAIN] = 1
        inserted[:, DEPTH_AT] += 1
        nameless[:, [UNDER_MAIN, FRAMED, BAD]] = 0
        # An article's own text would be a comment or notice if it stood in something of that name.
        named = np.vstack([marked[label], hidden[label]])
        named[:, BAD] = 1
        rows += [marked, hidden, inserted, nameless, named]
        labels += [label, label, np.zeros(2 * len(inserted) + len(named))]
    return np.vstack(rows), np.concatenate(labels).astype(float)


class Trees:
    """Boosted regression trees read from the text form of a fitted model."""

    def __init__(self, weights: list[float], texts: list[str]):
        self.trees = [(w, self._read(iter(re.findall(r"(If|Else|Predict:)(?: \(feature (\d+) (?:<=|>) )?\s*(-?[\d.E-]+)?", t)))) for w, t in zip(weights, texts, strict=True)]

    def _read(self, parts: Iterator[tuple[str, str, str]]):
        word, feature, value = next(parts)
        if word == "Predict:":
            return float(value)
        left = self._read(parts)
        next(parts)
        return int(feature), float(value), left, self._read(parts)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for weight, tree in self.trees:
            stack = [(tree, np.arange(len(rows)))]
            while stack:
                node, at = stack.pop()
                if isinstance(node, float):
                    total[at] += weight * node
                elif len(at):
                    below = rows[at, node[0]] <= node[1]
                    stack += [(node[2], at[below]), (node[3], at[~below])]
        return 2 * total


# Without marked pages to learn from: menus and notices by name, and everything else is text.
def _by_name(rows: np.ndarray) -> np.ndarray:
    return 1 - 4 * np.maximum(rows[:, FRAMED], rows[:, BAD])


def fit_articles(pages: DataFrame, seed: int = 42) -> Trees | None:
    """Boosted trees learned from a bounded sample of the pages that mark their article; None if none does.

    The sample takes some pages of each of some hosts, by hash.  Pages without a
    ``url`` count as those of one host.
    """
    checkpoint_root(pages.sparkSession)
    host = F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit("")) if "url" in pages.columns else F.lit("")
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]|articlebody")).select(host.alias("host"), "html")
    counted = marked.groupBy("host").agg(F.count("*").alias("n"))
    hosts = counted.sort((F.col("n") < RETURNING), F.xxhash64("host")).limit(TRAINING_HOSTS)  # those with texts to compare first
    few, steps = F.broadcast(hosts.checkpoint()), 1_000_000
    sample = marked.join(few, "host").where(F.pmod(F.xxhash64("html"), F.lit(steps)) * F.col("n") < steps * PAGES_PER_HOST)

    def rows(key: tuple, group: pa.Table) -> pa.Table:
        features, label = training_rows(sorted(group.column("html").to_pylist()))
        return pa.table({"row": pa.array(features.tolist(), pa.list_(pa.float64())), "label": pa.array(label, pa.float64())})

    nodes = sample.groupBy("host").applyInArrow(rows, "row array<double>, label double").coalesce(4).checkpoint()
    if nodes.select("label").distinct().count() < 2:
        return None
    data = nodes.select(array_to_vector("row").alias("features"), "label")
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=seed).fit(data)
    return Trees(list(model.treeWeights), [t.toDebugString for t in model.trees])


def kept_nodes(nodes: list[Node], odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which nothing stands inside a dropped one."""
    gain = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        gain[nodes[i].parent] += max(gain[i], 0.0)
    kept = gain > 0
    for i in range(1, len(nodes)):
        kept[i] &= kept[nodes[i].parent]
    return kept


def _text(page: PageParser, kept: np.ndarray) -> str:
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_articles(pages: DataFrame, model: Trees | None = None) -> DataFrame:
    """``text`` in place of ``html``: the main text, one line for each block.

    Character references are decoded and white space within a block becomes one
    space.  Null and empty pages, and pages without main text, give an empty text;
    repeated rows are read alike.
    """

    def make():
        score = model.log_odds if model else _by_name

        def work(htmls: list[str]) -> dict[str, list]:
            parsed = [parse_page(h) for h in htmls]
            odds = score(np.vstack([node_features(p.nodes) for p in parsed]))
            cuts = np.cumsum([len(p.nodes) for p in parsed])[:-1]
            return {"text": [_text(p, kept_nodes(p.nodes, o)) for p, o in zip(parsed, np.split(odds, cuts), strict=True)]}

        return work

    return with_text_columns(pages, "html", make, {"text": "string"})


def article_report(pages: DataFrame) -> DataFrame:
    """Address, main text and its length for every page."""
    rows = pages.select("page_id", "url", "html")
    return extract_articles(rows, fit_articles(rows)).withColumn("n_chars", F.length("text").cast("bigint"))
