"""Take the main text out of web pages with a graphical model over the page's tree.

Each block element of a page is a node that is either content or not. A node's
tag, the words in its class and id, and whether it is a list of links speak for
one or the other; a node also tends to be what its parent is. Messages passed
from the leaves to the root and back give every node its exact marginal, and
the text of the nodes that are more likely content is kept. The page as a whole
is content, so text stays unless something speaks against it.

The potentials are counts over labelled pages: a few made-up ones in this
module that show the usual parts of a page, and pages of the given table whose
``article`` or ``main`` element marks their content. Adverts, comments and the
like are not content, wherever they stand.

Defined cases: a null or empty page has an empty text, as has a page without
content. Unclosed elements end where their parent does, an unclosed button or
drawing at the next block, and an unclosed script with the page. Rows are kept
as they are; ``text`` replaces a column of that name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tokens import slices, with_columns

#: Pages of the given table to learn from.
SAMPLE_PAGES = 500

_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without text of the page: those that hold anything up to their end tag, and those made of other elements.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe"}
_SILENT = {"template", "svg", "select", "button", "object", "canvas", "audio", "video"}
#: Tags that say nothing about what they hold.
_PLAIN = set("div section center p ul ol li dl dt dd table tbody thead tfoot tr td th".split())
#: Tags and words in class or id of parts that are not content, even inside an article.
_APART = {f"tag:{t}" for t in ("nav", "aside", "footer", "form", "header", "menu", "dialog")} | set(
    "ad ads advert advertisement sponsored promo banner comment comments discussion replies share sharing social newsletter subscribe signup "
    "related sidebar widget cookie consent notice alert popup menu navbar navigation breadcrumb breadcrumbs footer".split()
)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)|<[!?/][^>]*+>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Made-up pages with the usual parts; ``data-main`` marks what is content.
_EXAMPLES = [
    """<body><header class="site-header top"><div class="logo">Site</div><nav class="menu"><ul><li><a>Home</a></li><li><a>News</a></li><li><a>Shop</a></li></ul></nav></header>
    <div class="cookie notice consent banner popup">We use cookies.</div><div class="content main post entry" data-main><h1>Title</h1><p>Long text of the story.</p><h2>Part</h2>
    <p>More text.</p><blockquote>Said so.</blockquote><ul><li>One point</li></ul></div><aside class="sidebar related widget"><p><a>Other</a></p><ul><li><a>Popular</a></li></ul></aside>
    <section id="comments" class="comments discussion replies"><h3>Comments</h3><div class="comment reply"><p>Nice one.</p></div></section><footer class="site-footer bottom copyright legal"><p>All rights reserved</p></footer></body>""",
    """<body><div id="header" class="header masthead"><p>Site</p></div><div id="nav" class="navigation navbar menu breadcrumb breadcrumbs"><a>A</a><a>B</a><a>C</a><a>D</a></div>
    <div class="ad ads advert advertisement sponsored promo banner"><p>Buy now</p></div><main data-main><section><h1>Title</h1><p>Text of the page.</p><pre>code</pre><table><tr><td>1</td><td>2</td></tr></table></section></main>
    <div class="sidebar"><div class="newsletter subscribe signup"><form><p>Your address</p></form></div></div><div class="share sharing social tags"><p>Share</p></div><div id="footer" class="footer"><p>Imprint</p></div></body>""",
    """<body><nav><ul><li><a>A</a></li><li><a>B</a></li><li><a>C</a></li></ul></nav><article data-main><h1>Title</h1><p>First.</p><p>Second.</p><figure><figcaption>A view</figcaption></figure><div class="text body"><p>Third.</p></div>
    <div class="ad advert"><p>Buy now</p></div><ul><li><a>One source</a></li><li><a>Another source</a></li><li><a>A third source</a></li></ul><div class="share social"><p>Tell others</p></div><section class="comments"><p>Well said</p></section></article>
    <div class="notice alert warning message"><p>Please note</p></div><aside><p>See also</p></aside><form class="search login"><p>Search</p></form><div class="comments"><ul><li><p>I agree</p></li></ul></div><footer><p>2020</p></footer></body>""",
    """<body><article data-main><h1>Title</h1><p>Text.</p></article><div class="comments"><article class="comment"><p>First!</p></article></div></body>""",
    """<body data-main><h1>Title</h1><p>A page that is nothing but text.</p><p><a>All of this is one link.</a></p><dl><dt>Word</dt><dd>Its meaning</dd></dl><ol><li>Step</li></ol></body>""",
]
#: How often each of those pages counts at least. Together they count as much as all given pages, so that a table of one template does not drown them.
_EXAMPLE_WEIGHT = 20
#: What stands in content is content with at least this chance, unless something speaks against it.
_STAYS = 0.9
#: As many links as make a list of links.
_MANY_LINKS = 3


class Page:
    """Block elements of a page as a tree in page order, and the text blocks between their tags."""

    def __init__(self, html: str):
        self.parent, self.cues, self.marked, self.blocks = [-1], [("tag:",)], [False], []
        self.links, self.chars, self.anchors, self.story = [0], [0], [0], [False]
        stack, open_tags, held, link, at = [("", 0)], Counter(), [], 0, 0

        def flush() -> None:
            if text := " ".join(unescape("".join(held)).split()):
                self.blocks.append((stack[-1][1], text))
            held.clear()

        def leave(tag: str) -> None:
            flush()
            while True:
                name, _ = stack.pop()
                open_tags[name] -= 1
                if name == tag:
                    return

        while at < len(html):
            tag = _TAG.search(html, at)
            text = html[at : tag.start() if tag else len(html)]
            if text:
                held.append(text)
                size = len(text.strip())
                self.chars[stack[-1][1]] += size
                self.links[stack[-1][1]] += size if link else 0
            if not tag:
                break
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                if name in _BLOCKS and open_tags[name] > 0:
                    leave(name)
                link -= name == "a" and link > 0
            elif name in _RAW | _SILENT:
                at = at if tag[0].endswith("/>") else self._end_of(name, html, at)
            elif name in _BLOCKS:
                flush()
                if open_tags["p"] > 0 and stack[-1][0] == "p":
                    leave("p")
                while stack[-1][0] in _CLOSES.get(name, ()):
                    leave(stack[-1][0])
                if name != "hr":
                    words = {w.lower() for groups in _NAMES.findall(tag[3]) for value in groups for w in _PART.findall(value)}
                    self.parent.append(stack[-1][1])
                    self.cues.append((f"tag:{name}", *sorted(words)))
                    self.marked.append("data-main" in tag[3])
                    self.links.append(0)
                    self.chars.append(0)
                    self.anchors.append(0)
                    self.story.append(name in ("article", "main") or self.story[stack[-1][1]])
                    stack.append((name, len(self.parent) - 1))
                    open_tags[name] += 1
            elif name == "br":
                held.append(" ")
            elif name == "a":
                link = 1
                self.anchors[stack[-1][1]] += 1
        flush()
        for k in range(len(self.parent) - 1, 0, -1):
            self.chars[self.parent[k]] += self.chars[k]
            self.links[self.parent[k]] += self.links[k]
            self.anchors[self.parent[k]] += self.anchors[k]

    @staticmethod
    def _end_of(name: str, html: str, at: int) -> int:
        """Where an element without text of the page ends, whose start tag ends at ``at``."""
        depth, block = 1, len(html)
        if name in _RAW:
            end = re.compile(rf"</{name}[^>]*>?", re.I).search(html, at)
            return end.end() if end else block
        for tag in _TAG.finditer(html, at):
            kind = (tag[2] or "").lower()
            if kind in _BLOCKS:
                block = min(block, tag.start())
            elif kind == name and tag[1]:
                depth -= 1
                if not depth:
                    return tag.end()
            elif kind == name and not tag[0].endswith("/>"):
                if name in ("button", "select"):  # these can't hold each other, so the first was never closed
                    break
                depth += 1
        return block

    def evidence(self, k: int) -> tuple[str, ...]:
        listed = self.anchors[k] >= _MANY_LINKS and 2 * self.links[k] > self.chars[k]
        links = ["links in a story" if self.story[k] else "links"] if listed else []
        return (*(c for c in self.cues[k] if c[4:] not in _PLAIN or c[:4] != "tag:"), *links)

    def labels(self) -> list[bool] | None:
        """Content as the page itself marks it, with all that holds it, or None if the page marks nothing."""
        tops = self.marked if any(self.marked) else [c[0] in ("tag:article", "tag:main") for c in self.cues]
        if not any(tops):
            return None
        apart, out = [], []
        for k, top in enumerate(tops):
            up = self.parent[k]
            apart.append(not _APART.isdisjoint(self.cues[k]) or (k > 0 and apart[up]))
            out.append(not apart[k] and (top or (k > 0 and out[up])))
        for k in range(len(out) - 1, 0, -1):
            out[self.parent[k]] |= out[k]
        return out


class Potentials:
    """What evidence and parents say about a node, as counted on labelled pages."""

    def __init__(self, pages: Iterable[str] = ()):
        seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
        nodes, edges = Counter(), Counter()
        given = list(pages)
        own = max(_EXAMPLE_WEIGHT, len(given) // len(_EXAMPLES))
        for weight, html in [*((own, x) for x in _EXAMPLES), *((1, x) for x in given)]:
            page = Page(html)
            labels = page.labels()
            for k, label in enumerate(labels or ()):
                nodes[label] += weight
                for cue in page.evidence(k):
                    seen[label][cue] += weight
                if k:
                    edges[labels[page.parent[k]], label] += weight
        share = {cue: [(seen[y][cue] + 1) / (nodes[y] + 2) for y in (False, True)] for cue in {*seen[True], *seen[False]}}
        self.cue = {cue: (a / max(a, b), b / max(a, b)) for cue, (a, b) in share.items()}
        self.cue |= dict.fromkeys(("tag:", "tag:html", "tag:body"), (1e-12, 1.0))  # the page as a whole is content
        stays = [(edges[p, p] + 1) / (edges[p, False] + edges[p, True] + 2) for p in (False, True)]
        stays[1] = max(_STAYS, stays[1])
        self.edge = [[stays[0], 1 - stays[0]], [1 - stays[1], stays[1]]]

    def marginals(self, page: Page) -> list[float]:
        """The chance of each node to be content, by one pass up the tree and one down.

        A node that nothing speaks for or against is what its parent is.
        """
        own, edges = [], []
        for k in range(len(page.parent)):
            no, yes = 1.0, 1.0
            cues = [self.cue[c] for c in page.evidence(k) if c in self.cue]
            for a, b in cues:
                no, yes = no * a, yes * b
            own.append((no, yes))
            edges.append(self.edge if cues else ((1.0, 0.0), (0.0, 1.0)))
        below, up = own[:], [(1.0, 1.0)] * len(own)
        for k in range(len(own) - 1, 0, -1):
            (p00, p01), (p10, p11) = edges[k]
            no, yes = below[k]
            a, b = p00 * no + p01 * yes, p10 * no + p11 * yes
            top = max(a, b)
            up[k] = a, b = a / top, b / top
            no, yes = below[page.parent[k]]
            no, yes = no * a, yes * b
            top = max(no, yes, math.ulp(0.0))
            below[page.parent[k]] = max(no / top, 1e-200), max(yes / top, 1e-200)
        belief = below[:]
        for k in range(1, len(own)):
            (p00, p01), (p10, p11) = edges[k]
            no, yes = belief[page.parent[k]]
            no, yes = no / max(up[k][0], 1e-200), yes / max(up[k][1], 1e-200)
            top = max(no, yes)
            no, yes = no / top, yes / top
            a, b = below[k][0] * (no * p00 + yes * p10), below[k][1] * (no * p01 + yes * p11)
            top = max(a, b)
            belief[k] = max(a / top, 1e-200), max(b / top, 1e-200)
        return [yes / (no + yes) for no, yes in belief]


def main_text(html: str | None, potentials: Potentials) -> str:
    """Text of the content blocks, one line each."""
    if not html:
        return ""
    page = Page(html)
    chance = potentials.marginals(page)
    return "\n".join(text for node, text in page.blocks if chance[node] > 0.5)


def learn(pages: DataFrame, html: str = "html", rows: int = SAMPLE_PAGES, seed: int = 7) -> Potentials:
    """Count potentials on about ``rows`` pages whose markup names their content."""
    marked = pages.select(html).where(F.col(html).rlike("(?i)<(article|main)[ >]"))
    return Potentials(r[0] for r in marked.where(F.rand(seed) < rows / max(1, marked.count())).collect())


def extract_text(pages: DataFrame, potentials: Potentials, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html):
            texts = [main_text(x, potentials) for x in batch.column(html).to_pylist()]
            yield with_columns(batch, text=pa.array(texts, pa.string()))

    return pages.mapInArrow(extract, pages.withColumn("text", F.lit("")).schema)
