"""Main-text extraction from web pages with boosted trees over the nodes of the page.

A page becomes a tree of block elements and text blocks. Each node is scored by trees that
see its tag and attribute words, its depth and siblings, and the text, links and punctuation
below it. Decoding is hierarchical: a node can only be kept together with its parent, so the
best set of nodes is found from the leaves up, and no kept text lies in a dropped menu.
Paragraphs, headings and list items go with the element that holds them, unless their own
attributes speak against them or they stand directly in the page's body.

No page comes with labels, so the trees are fitted on layouts composed from the texts of
sampled pages: every composed part is known to be article or not, and tags and class names
vary or are missing, so that the shape of the text counts as much as its markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import escape
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.boosting import BoostedTrees
from tallyho.llm.sampling import hashed_sample
from tallyho.plans.tables import read_table

#: Pages whose texts the training layouts are composed from, at most, and the characters read of each.
TRAINING_PAGES = 400
TRAINING_CHARS = 20_000
LAYOUTS = 3

HIDDEN = frozenset("script style title template noscript svg math iframe object select textarea button canvas audio video".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that an implied end does not reach beyond.
BOUNDS = frozenset("body article section main div table ul ol dl nav aside header footer form blockquote".split())
#: Elements that follow the one that holds them, by kind; text blocks are kind 0, others 4, and the page itself 5.
LEAVES = {"p": 1} | {f"h{i}": 2 for i in range(1, 7)} | dict.fromkeys(
    "li td th tr thead tbody tfoot caption dt dd figure figcaption blockquote pre".split(), 3
)
PAGE = 5
ARTICLE_WORDS = frozenset("article main content post entry story body text blog page news".split())
OTHER_WORDS = frozenset(
    "nav menu menubar navbar navigation breadcrumb breadcrumbs footer header banner masthead aside sidebar side widget related "
    "recommended share social ad ads advert advertisement sponsor sponsored promo cookie cookies consent notice alert popup modal "
    "newsletter subscribe signup login form search comment comments reply replies disqus tags pagination pager copyright legal".split()
)
_FIELDS = 9  # parent, depth, position, article words, other words, is text, tag kind, link characters, text characters


class PageTree(HTMLParser):
    """The nodes of a page in document order; texts of blocks are in ``texts`` under their node number."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[list[int]] = [[0] * _FIELDS]
        self.nodes[0][6] = PAGE
        self.texts: dict[int, str] = {}
        self._open, self._children = [(0, "")], [0]
        self._parts: list[str] = []
        self._linked = self._link = 0
        self._hidden: list[str] = []  # a hidden element and what is open inside it
        self.feed(html)
        self.close()
        self._flush()

    def _add(self, words: set[str], kind: int, text: str = "") -> int:
        parent, number = self._open[-1][0], len(self.nodes)
        self._children[parent] += 1
        good, bad = len(words & ARTICLE_WORDS), len(words & OTHER_WORDS)
        linked = self._linked if text else 0
        self.nodes.append([parent, len(self._open), self._children[parent], good, bad, bool(text), kind, linked, len(text)])
        self._children.append(0)
        return number

    def _flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.texts[self._add(set(), 0, text)] = text
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden or tag in HIDDEN:
            if tag not in VOID:
                self._hidden.append(tag)
            return
        if tag in INLINE:
            self._link += tag == "a"
            if tag == "br":
                self._parts.append(" ")
            return
        self._link = 0
        self._flush()
        if tag in VOID:
            return
        ends = CLOSES.get(tag, ("p",))
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][1] in ends:
                del self._open[at:]
                break
            if self._open[at][1] in BOUNDS:
                break
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        words = {tag, *re.split(r"[^a-z]+", names.lower())}
        kind = 5 if tag in ("html", "body") else LEAVES.get(tag, 4)
        self._open.append((self._add(words, kind), tag))

    def handle_endtag(self, tag: str) -> None:
        if tag in self._hidden:
            while self._hidden.pop() != tag:
                pass
            return
        if self._hidden:
            # Only the end of an element around it closes a hidden one that has no end tag.
            if tag in INLINE or all(tag != name for _, name in self._open):
                return
            self._hidden = []
        if tag == "a":
            self._link = max(0, self._link - 1)
        elif tag not in INLINE and tag not in HIDDEN:
            self._flush()
            for at in range(len(self._open) - 1, 0, -1):
                if self._open[at][1] == tag:
                    del self._open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            if self._link:
                self._linked += len(data)


def node_features(trees: Sequence[PageTree]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature rows for all nodes of several pages, each node's parent, and where each page starts."""
    sizes = np.array([len(t.nodes) for t in trees])
    heads = np.concatenate(([0], np.cumsum(sizes)))
    node = np.array([n for t in trees for n in t.nodes], np.float64).reshape(-1, _FIELDS)
    parent = node[:, 0].astype(int) + np.repeat(heads[:-1], sizes)
    depth = node[:, 1].astype(int)
    stops = np.zeros(len(node))
    for start, tree in zip(heads, trees):
        for number, text in tree.texts.items():
            stops[start + number] = text.count(".") + text.count(",")
    below = np.column_stack([node[:, 8], node[:, 7], stops, node[:, 5]])  # characters, linked, stops, blocks
    above = node[:, 3:5].copy()
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max(initial=0) + 1)]
    for rows in levels:
        np.add(above[rows], above[parent[rows]], out=above[rows])
        above[rows] = node[rows, 3:5] + above[parent[rows]]
    for rows in reversed(levels):
        np.add.at(below, parent[rows], below[rows])
    siblings = np.bincount(parent, minlength=len(node))
    chars, page = below[:, 0], np.repeat(below[heads[:-1], 0], sizes)
    features = np.column_stack(
        [
            node[:, 3:7],
            above,
            np.minimum(depth, 20),
            np.log1p(chars),
            chars / np.maximum(1, below[:, 3]),
            below[:, 1] / np.maximum(1, chars),
            below[:, 2] / np.maximum(1, chars) * 100,
            chars / np.maximum(1, page),
            chars / np.maximum(1, chars[parent]),
            siblings[parent],
            node[:, 2] / np.maximum(1, siblings[parent]),
            np.log1p(chars[parent]),
            below[parent, 1] / np.maximum(1, chars[parent]),
        ]
    )
    return features, parent, heads


def decode(margin: np.ndarray, features: np.ndarray, parent: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The best set of kept nodes in which every kept node's parent is kept too."""
    others, kind = features[:, 1], features[:, 3]
    follows = (kind < 4) & (others == 0) & (kind[parent] != PAGE)
    worth = np.where(follows, 1e-6, margin)
    worth[heads[:-1]] = 0
    values, up = worth.tolist(), parent.tolist()
    for node in range(len(values) - 1, -1, -1):
        if values[node] > 0 and up[node] != node:
            values[up[node]] += values[node]
    kept = [False] * len(values)
    for node, value in enumerate(values):
        kept[node] = up[node] == node or (value > 0 and kept[up[node]])
    return np.array(kept, bool)


def main_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page, one line per block."""
    trees = [PageTree(p or "") for p in pages]
    if not trees:
        return []
    features, parent, heads = node_features(trees)
    kept = decode(model.margin(features), features, parent, heads)
    return ["\n".join(t for n, t in tree.texts.items() if kept[at + n]) for at, tree in zip(heads, trees)]


def composed_page(texts: Sequence[str], rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page composed of ``texts`` in a random layout, and the texts that make up its article."""
    pick = lambda *options: options[rng.integers(len(options))]
    words = lambda count: " ".join(pick(*texts).split()[:count]) or "more"
    mark = iter(range(10**6))
    tagged = lambda text: f"{text} {next(mark)}z"
    named = rng.random() < 0.7

    def box(tag: str, names: Sequence[str], inside: str) -> str:
        attribute = f' class="{pick(*names)}"' if named and names else ""
        tag = tag if named and rng.random() < 0.6 else "div"
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def links(count: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{escape(words(rng.integers(1, 4)))}</a></li>' for _ in range(count)) + "</ul>"

    brief = rng.random() < 0.3
    count, longest = (rng.integers(1, 3), 3) if brief else (rng.integers(1, 12), 6)
    article = [tagged(words(rng.integers(2, 12)))] + [tagged(words(int(np.exp(rng.uniform(1, longest))))) for _ in range(count)]
    shapes = {
        "<figure><img src=a.png><figcaption>{}</figcaption></figure>": 0.04,
        "<blockquote>{}</blockquote>": 0.03,
        "<ul><li>{}</li></ul>": 0.04,
        "<table><tr><td>{}</td></tr></table>": 0.04,
    }

    def part(text: str) -> str:
        """A paragraph of the article, or now and then a caption, a quotation, a list or a table."""
        shape = rng.choice(["<p>{}</p>", *shapes], p=[1 - sum(shapes.values()), *shapes.values()])
        if "<li>" in shape or "<td>" in shape:
            rows = [tagged(words(rng.integers(1, 9))) for _ in range(rng.integers(1, 7))]
            article.extend(rows)
            text = ("</li><li>" if "<li>" in shape else pick("</td><td>", "</td></tr><tr><td>")).join([escape(text), *map(escape, rows)])
            return shape.format(text)
        return shape.format(escape(text))

    body = f"<h1>{escape(article[0])}</h1>" + "".join([part(t) for t in article[1:]])
    short = lambda: f"<p>{escape(words(rng.integers(5, 25)))}</p>"
    inner = box("aside", ["related", "ad", "share", "newsletter"], links(3) if rng.random() < 0.5 else short())
    if rng.random() < 0.3:
        at = body.index("</h1>") + 5
        body = body[:at] + inner + body[at:]
    before = [
        box("nav", ["menu", "navbar", "main-nav"], links(rng.integers(3, 12))),
        box("header", ["site-header", "banner", "masthead"], short()),
        box("div", ["ad", "advert", "promo", "sponsored"], escape(words(rng.integers(5, 25)))),
        box("div", ["cookie-notice", "notice", "consent", "alert"], short()),
    ]
    after = [
        box("aside", ["sidebar", "widget", "related"], short() + links(4)),
        box("form", ["newsletter", "search-form", "login"], f"{escape(words(6))}<input>"),
        box("section", ["comments", "comment-list", "replies"], "".join(box("div", ["comment", "reply"], short()) for _ in range(rng.integers(1, 6)))),
        box("footer", ["footer", "copyright", "site-footer"], escape("© " + words(rng.integers(4, 14)))),
    ]
    chosen = lambda parts: "".join(p for p in parts if rng.random() < 0.6)
    main = box(pick("article", "main"), ["content", "post", "entry-content", "story", "article-body"], body)
    main = body if rng.random() < 0.2 else main
    return f"<body>{chosen(before)}{main}{chosen(after)}</body>", {" ".join(t.split()) for t in article}


def fit_pages(texts: Sequence[Sequence[str]], seed: int = 0) -> BoostedTrees:
    """Trees fitted on ``LAYOUTS`` composed pages for each list of block texts."""
    rng = np.random.default_rng(seed)
    trees, truth = [], []
    for blocks in [t for t in texts for _ in range(LAYOUTS)]:
        page, article = composed_page(blocks, rng)
        tree = PageTree(page)
        good = np.zeros(len(tree.nodes), bool)
        for number, text in tree.texts.items():
            while text in article and not good[number]:
                good[number] = True
                number = tree.nodes[number][0]
                text = text if number else ""
        trees.append(tree)
        truth.append(good)
    if not trees:
        return BoostedTrees.fit(np.zeros((0, 1)), np.zeros(0))
    features, _, heads = node_features(trees)
    keep = np.ones(len(features), bool)
    keep[heads[:-1]] = False
    return BoostedTrees.fit(features[keep], np.concatenate(truth)[keep].astype(float), rounds=60)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    ``text`` holds the article's blocks in page order, one per line, with character references
    decoded and white space turned into single spaces; it is empty for null, empty and
    text-free pages. Repeated rows are returned as often as they occur; other columns are ignored.
    """
    written = pages.where(F.length("html") > 0).select(F.substring("html", 1, TRAINING_CHARS).alias("html"))
    rows = hashed_sample(written, "html", TRAINING_PAGES).collect()
    blocks = [[t for t in PageTree(r[0]).texts.values() if len(t) > 40] for r in rows]
    model = fit_pages([b for b in blocks if b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = main_texts(part.column(2).to_pylist(), model)
                counts = pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), counts], names)

    names = ["page_id", "url", "text", "n_chars"]
    known = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return known.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
