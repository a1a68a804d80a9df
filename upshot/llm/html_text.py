"""Main text of web pages by boosted trees over DOM nodes.

A page becomes a tree of elements and text runs. Boosted regression trees score how likely
each node belongs to the article, from the text and link density of its subtree, its depth
and siblings, its tag, and words in its attributes and those of its ancestors. Decoding then
picks the best set of nodes in which every kept node's parent is kept, so a rejected menu
cannot hold accepted items.

The trees are trained on at most ``sample`` pages whose markup names its parts (``article``
or ``main``): as they are, with further named surroundings and inline links added from the
page's own words, and each also with the names hidden, so that pages built of plain ``div``
elements are judged by their shape. Without any such page the markup rules that label the
training nodes decide alone.

Texts inside one block element are joined as they stand, with runs of white space turned
into one space; blocks are joined by line feeds in page order. Null and empty pages have an
empty text. Repeated rows get equal results. An empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_PAGES, TREES, LEVELS, BINS, RATE = 300, 30, 3, 32, 0.3

#: Elements without content, those that start a new block, and those whose text is not shown:
#: first those that end only at their own end tag, then those that hold further elements.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table
tbody td tfoot th thead tr ul""".split())
RAW = "script|style|template|noscript|title|textarea|iframe"
HIDDEN = frozenset("svg select button".split())
#: What an opening tag closes, if it stands directly in the same list, table or text.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    **dict.fromkeys(BLOCK - {"br", "li", "dt", "dd", "tr", "td", "th", "body", "html"}, {"p"}),
}
SCOPES = frozenset("html body article aside div section main table ul ol dl td th blockquote form nav header footer".split())
#: Tags and attribute words that name an article, and those that name its surroundings.
ARTICLE = frozenset("article main".split())
AROUND = frozenset("nav header footer aside form menu dialog".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
AROUND_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer form header login menu modal nav navbar navigation newsletter notice notices pagination popup promo
promoted related replies reply response responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Endings that say the same when written together with another word, as in ``usercomments``.
AROUND_ENDINGS = tuple("comment comments sidebar navbar nav menu banner popup modal newsletter".split())
#: First words of names such as ``has-sidebar``, which tell what an element holds or how it looks.
MODIFIERS = frozenset("has is no not with without show hide".split())
TAG_GROUPS = ("a", "li ul ol dl dt dd", "p", "h1 h2 h3 h4 h5 h6", "table tr td th tbody thead", "div section span", "html body", "#text")
GROUP_OF = {tag: number for number, tags in enumerate(TAG_GROUPS) for tag in tags.split()}

#: What ends an element of ``HIDDEN`` that has no end tag of its own.
ENDS_HIDDEN = BLOCK - frozenset("br hr legend option".split())
RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.I) for tag in RAW.split("|")}
SAME_TAG = {tag: re.compile(rf"<(/?){tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in HIDDEN}
#: A tag ends at the first '>' outside quotes or with the page; a quote that never closes is an
#: ordinary character. So every match uses up what it read, and a page is read in linear time.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=1 << 14)
def named_parts(attributes: str) -> tuple[bool, bool]:
    """Whether the attributes name an article, and whether they name surroundings."""
    content = around = False
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [word.lower() for word in WORD.findall(name)]
            if words and words[0] not in MODIFIERS:
                content |= not CONTENT_WORDS.isdisjoint(words)
                around |= any(word in AROUND_WORDS or word.endswith(AROUND_ENDINGS) for word in words)
    return content, around


@dataclass
class Page:
    """Nodes of a page in document order; node 0 is the page itself."""

    parent: list[int] = field(default_factory=lambda: [-1])
    tag: list[str] = field(default_factory=lambda: ["#page"])
    depth: list[int] = field(default_factory=lambda: [0])
    #: Inside a link, and what the node's own attributes name: an article, surroundings.
    link: list[bool] = field(default_factory=lambda: [False])
    names: list[tuple[bool, bool]] = field(default_factory=lambda: [(False, False)])
    #: Own or inherited, once the page is read: inside a named article, inside named surroundings.
    article: list[bool] = field(default_factory=list)
    around: list[bool] = field(default_factory=list)
    #: Text runs: (node, block number, raw text).
    runs: list[tuple[int, int, str]] = field(default_factory=list)

    def add(self, parent: int, tag: str, attributes: str = "") -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.depth.append(self.depth[parent] + 1)
        self.link.append(self.link[parent] or tag == "a")
        self.names.append(named_parts(attributes) if "=" in attributes else (False, False))
        return len(self.parent) - 1

    def settle(self) -> None:
        """Decide which nodes lie in named articles and in named surroundings.

        A name alone does not condemn a subtree: one that holds an article, or the main heading
        and most of the page's text, is not its surroundings. Nor is the header of an article.
        """
        count = len(self.parent)
        length, holds, heading = [0] * count, [False] * count, [False] * count
        own = [tag in ARTICLE and not names[1] for tag, names in zip(self.tag, self.names)]
        for node, _, raw in self.runs:
            length[node] += len(raw)
        for node in range(count - 1, 0, -1):
            up = self.parent[node]
            length[up] += length[node]
            holds[up] |= holds[node] or own[node]
            heading[up] |= heading[node] or self.tag[node] == "h1"
        self.article, self.around = [False] * count, [False] * count
        for node in range(1, count):
            up, tag = self.parent[node], self.tag[node]
            self.article[node] = self.article[up] or own[node]
            named = tag in AROUND and not (tag == "header" and self.article[up]) or self.names[node][1] and tag not in ("html", "body")
            self.around[node] = self.around[up] or named and not (holds[node] or heading[node] and 2 * length[node] > length[0])


@dataclass(frozen=True)
class Open:
    """An open element; hidden ones have no node, and ``loose`` ones end at the next block."""

    tag: str
    node: int | None
    loose: bool = False


def closed_elements(source: str, tag: str) -> set[int]:
    """Where the elements of a hidden tag start that have an end tag; only ``svg`` nests."""
    waiting, closed = [], set()
    for found in SAME_TAG[tag].finditer(source):
        if found[1]:
            closed.update(waiting[-1:])
            del waiting[-1:]
        elif tag != "svg":
            waiting = [found.start()]
        elif found[0][-2] != "/":
            waiting.append(found.start())
    return closed


def parse_page(source: str) -> Page:
    """Nodes and shown text of a page.

    A hidden element without an end tag of its own ends with its parent or at the next block
    element, so the text behind it is kept.
    """
    page, stack, block, at = Page(), [Open("#page", 0)], 0, 0
    closed: dict[str, set[int]] = {}
    opened: Counter[str] = Counter()

    def push(element: Open) -> None:
        stack.append(element)
        opened[element.tag] += 1

    def close(place: int) -> None:
        opened.subtract(x.tag for x in stack[place:])
        del stack[place:]

    def text(raw: str) -> None:
        if stack[-1].node is None:
            return
        if raw and not raw.isspace():
            page.runs.append((page.add(stack[-1].node, "#text"), block, raw))
        elif raw and page.runs and page.runs[-1][1] == block:
            page.runs.append((page.runs[-1][0], block, raw))

    while token := TOKEN.search(source, at):
        text(source[at : token.start()])
        at = token.end()
        empty = source[at - 2] == "/"
        if token[1]:
            if not (empty and opened["svg"]):
                end = RAW_END[token[1].lower()].search(source, at)
                at = end.end() if end else len(source)
            continue
        if token[3] is None:
            continue
        tag = token[3].lower()
        if token[2]:
            shown = stack[-1].node is not None
            for place in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[place].tag == tag:
                    shown = stack[place].node is not None
                    close(place)
                    break
            block += shown and tag in BLOCK
            continue
        while stack[-1].loose and (tag in ENDS_HIDDEN or tag in ("button", "select")):
            close(len(stack) - 1)
        if stack[-1].node is None:
            if tag not in VOID and not empty:
                push(Open(tag, None, stack[-1].loose))
            continue
        if tag in HIDDEN:
            if tag not in closed:
                closed[tag] = closed_elements(source, tag)
            whole = token.start() in closed[tag]
            if whole or not empty:
                push(Open(tag, None, not whole))
            continue
        block += tag in BLOCK
        closes = CLOSES.get(tag, ())
        for place in range(len(stack) - 1, 0, -1) if any(opened[x] for x in closes) else ():
            if stack[place].tag in closes:
                close(place)
                break
            if stack[place].tag in SCOPES:
                break
        node = page.add(stack[-1].node, tag, token[4])
        if tag not in VOID:
            push(Open(tag, node))
    text(source[at:])
    page.settle()
    return page


def node_features(page: Page, named: bool = True) -> np.ndarray:
    """A row for each node; ``named=False`` hides what the markup calls its parts."""
    count = len(page.parent)
    length, links, below, paragraphs, children = ([0] * count for _ in range(5))
    place = [0] * count
    for node, _, raw in page.runs:
        length[node] += len(raw)
        links[node] += len(raw) * page.link[node]
    for node in range(1, count):
        place[node] = children[page.parent[node]]
        children[page.parent[node]] += 1
    for node in range(count - 1, 0, -1):
        up = page.parent[node]
        length[up] += length[node]
        links[up] += links[node]
        below[up] += below[node] + 1
        paragraphs[up] += paragraphs[node] + (page.tag[node] == "p")
    parent = np.maximum(page.parent, 0)
    length, links, below, paragraphs, children = (np.array(x, float) for x in (length, links, below, paragraphs, children))
    group = np.array([GROUP_OF.get(tag, -1) for tag in page.tag])
    words = np.array(page.names, float)
    names = [np.array(page.article, float), np.array(page.around, float), words[:, 0], words[:, 1] * (np.array(page.around) > 0)]
    columns = [
        np.log1p(length), length / (below + 1), links / np.maximum(length, 1), length / max(length[0], 1), length / np.maximum(length[parent], 1),
        np.log1p(length[parent]), links[parent] / np.maximum(length[parent], 1), np.log1p(paragraphs), np.log1p(paragraphs[parent]),
        np.array(page.depth, float), children[parent], np.array(place) / np.maximum(children[parent], 1),
        *((group == number).astype(float) for number in range(len(TAG_GROUPS))), *(x if named else np.zeros(count) for x in names),
    ]
    return np.stack(columns, 1)


def markup_labels(page: Page) -> np.ndarray:
    """Nodes inside the named article but not its named surroundings, and their ancestors."""
    label = np.array(page.article) & ~np.array(page.around)
    for node in range(len(label) - 1, 0, -1):
        if label[node]:
            label[page.parent[node]] = True
    return label


@dataclass
class BoostedTrees:
    """Complete binary trees of fixed depth whose leaf values add up to a log-odds score."""

    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def leaf(self, rows: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
        node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(LEVELS):
            node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
        return node - (2**LEVELS - 1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.start + sum((value[self.leaf(rows, feature, limit)] for feature, limit, value in self.trees), np.zeros(len(rows)))


def train_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Gradient boosting of the log-loss with second-order leaf values and binned splits."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T, strict=True)])
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    score = np.full(len(rows), model.start)
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        feature, limit = np.zeros(2**LEVELS - 1, np.int64), np.full(2**LEVELS - 1, np.inf)
        node = np.zeros(len(rows), np.int64)
        for level in range(LEVELS):
            first, width = 2**level - 1, 2**level
            gains = np.zeros((len(cuts), width, BINS))
            for number, column in enumerate(binned):
                cell = (node - first) * BINS + column
                left = [np.bincount(cell, x, width * BINS).reshape(width, BINS).cumsum(1) for x in (slope, bend)]
                right = [x[:, -1:] - x for x in left]
                gains[number] = sum(s**2 / (b + 1) for s, b in (left, right))
            for place in range(width):
                number, cut = np.unravel_index(gains[:, place].argmax(), gains[:, place].shape)
                if cut < len(cuts[number]):
                    feature[first + place], limit[first + place] = number, cuts[number][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > limit[node])
        leaf = node - (2**LEVELS - 1)
        value = RATE * np.bincount(leaf, slope, 2**LEVELS) / (np.bincount(leaf, bend, 2**LEVELS) + 1)
        model.trees.append((feature, limit, value))
        score += value[leaf]
    return model


#: Surroundings that training pages may lack: (mark they follow or precede, markup).
EXTRAS = (
    ("<body>", "<header class='site-header'><a href='/'>{0}</a></header><div class='cookie-notice'><p>{1}</p></div>"),
    ("</p>", "<aside class='related'><a href='/r'>{0}</a></aside><form class='newsletter'><p>{1}</p><input></form>"),
    ("</article>", "<div class='share'><a href='/s'>{0}</a></div><section class='comments'><p>{1}</p><p>{2}</p></section>"),
    ("</body>", "<div class='sidebar'><p>{2}</p><ul><li><a href='/t'>{0}</a></li></ul></div>"),
)


def enriched(source: str) -> str:
    """A training page with more surroundings and some linked words in its paragraphs."""
    shown = re.sub(r"<[^>]*>", " ", source.partition("<article>")[2]).split() or ["-"]
    texts = [" ".join(shown[:size]) for size in (2, 12, 40)]
    source = re.sub(r"<p>(\w+) (\w+)", r"<p>\1 <a href='/l'>\2</a>", source)
    for mark, markup in EXTRAS:
        added = markup.format(*texts)
        source = source.replace(mark, added + mark if mark in ("</article>", "</body>") else mark + added, 1)
    return source


def fit_extractor(pages: DataFrame, sample: int = TRAIN_PAGES, id_col: str = "page_id", html_col: str = "html") -> BoostedTrees | None:
    """Train on up to ``sample`` pages with named articles, those with the smallest id hashes."""
    named = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html")).where(F.lower("html").rlike("<(article|main)\\b"))
    rows, labels = [], []
    for row in named.orderBy(F.xxhash64("id"), "id").limit(sample).toLocalIterator():
        for source in (row["html"], enriched(row["html"])):
            page = parse_page(source)
            label = markup_labels(page)
            rows += [node_features(page), node_features(page, named=False)]
            labels += [label, label]
    return train_trees(np.concatenate(rows), np.concatenate(labels).astype(float)) if rows else None


def decode(page: Page, score: np.ndarray) -> list[bool]:
    """Best set of nodes that holds each kept node's parent: a subtree stays or goes by its sum."""
    total = score.tolist()
    for node in range(len(total) - 1, 0, -1):
        if total[node] > 0:
            total[page.parent[node]] += total[node]
    kept = [True] * len(total)
    for node in range(1, len(total)):
        kept[node] = kept[page.parent[node]] and total[node] > 0
    return kept


def block_text(page: Page, kept: list[bool]) -> str:
    blocks: dict[int, list[str]] = {}
    for node, block, raw in page.runs:
        if kept[node]:
            blocks.setdefault(block, []).append(raw)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(text for text in texts if text)


def extract_text(pages: DataFrame, model: BoostedTrees | None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, main ``text`` and its length ``n_chars`` of every page."""

    def texts(sources: list[str | None]) -> Iterator[str]:
        for at in range(0, len(sources), 256):
            parsed = [parse_page(source or "") for source in sources[at : at + 256]]
            if model is None:
                scores = [np.where(markup_labels(page), 1.0, -1.0) for page in parsed]
            else:
                every = model.score(np.concatenate([node_features(page) for page in parsed]))
                scores = np.split(every, np.cumsum([len(page.parent) for page in parsed])[:-1])
            for page, score in zip(parsed, scores, strict=True):
                yield block_text(page, decode(page, score)).encode("utf-8", "replace").decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(texts(batch.column("html").to_pylist()))
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "url": batch.column("url"), "text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64())})

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, url string, text string, n_chars bigint")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
