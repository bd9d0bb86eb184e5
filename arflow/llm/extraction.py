"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A logistic classifier weighs what surrounds
each block (elements, their classes and roles, share of link text, length), and
its costs become the capacities between the block and two terminals, content and
boilerplate. Blocks next to each other, and blocks of one parent element, are
tied by smoothness edges. The minimum cut that parts the terminals labels all
blocks of the page at once, so that a short paragraph amid an article stays and
a long notice amid a menu goes.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text never shows as text of the page.
HIDDEN = frozenset("script style noscript template svg math head title iframe object canvas audio video "
                   "button select option textarea datalist".split())
#: Elements that a page's head may hold; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an element says of the text inside it, as log-odds of being content.
ELEMENTS = {"article": 4.0, "main": 3.0, "p": 0.7, "h1": 1.0, "h2": 0.5, "h3": 0.5, "blockquote": 0.5, "pre": 0.5,
            "nav": -14.0, "footer": -14.0, "aside": -14.0, "menu": -14.0, "dialog": -14.0,
            "header": -5.0}
#: Parts of class names and ids that tell of anything but the article.
NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|breadcrumbs?|sidebar|side|widget|footer|masthead|cookies?|"
    r"consent|notice|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|share|sharing|social|related|"
    r"recommend\w*|comments?|commentlist|reply|replies|disqus|respond|pagination|pager|toolbar|copyright|legal|"
    r"disclaimer|search", re.I)
#: First and last parts of names that say how a page is laid out, not what an element holds.
LAYOUT_FIRST = frozenset("has no with without is are js show hide".split())
LAYOUT_LAST = frozenset("fixed sticky open opened closed active enabled disabled visible hidden on off".split())
_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
#: Elements whose ids are targets of links and name the text itself.
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd figure blockquote pre table".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
NAMED, SMOOTH_NEXT, SMOOTH_PARENT, UNIT = -14.0, 0.6, 0.4, 1000
#: Of text in a doubtful element, unless it holds the article or this share of all text that nothing else speaks against.
DOUBTFUL, WHOLE_PAGE = -14.0, 0.9
#: Of text outside the article on pages that mark one.
OUTSIDE = -4.0


def names_boilerplate(name: str) -> bool:
    """Whether one whole class name or id starts or ends with a word for what is no article."""
    parts = [p for p in _PARTS.split(name) if p]
    if not parts or parts[0].lower() in LAYOUT_FIRST or parts[-1].lower() in LAYOUT_LAST:
        return False
    return bool(NAMES.fullmatch(parts[0]) or NAMES.fullmatch(parts[-1]))


class _Blocks(HTMLParser):
    """Collects (text, log-odds, parent element, whether in an article, doubtful elements around it) of each block, in page order.

    Doubtful are forms and elements whose names tell of boilerplate. The log-odds leave them
    out, as they can be judged only when the whole page is known.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int]] = [("", 0.0, 0)]  # element, log-odds so far, number
        self.blocks: list[tuple[str, float, int, bool, list[int]]] = []
        self.around_article: set[int] = set()
        self.around_first: set[int] | None = None
        self.named: set[int] = set()
        self.text: list[str] = []
        self.marked = False
        self.linked = self.count = self.hidden = self.links = 0

    def doubtful(self) -> list[int]:
        return [number for name, _, number in self.open if name == "form" or number in self.named]

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            block = next(e for e in reversed(self.open) if e[0] not in INLINE)
            size = len(text)
            odds = block[1] + min(size, 200) / 200 - 4 * min(self.linked / size, 1)
            inside = any(e[0] in ("article", "main") for e in self.open)
            self.marked |= inside
            self.blocks.append((text, odds, block[2], inside, self.doubtful()))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_element("head")  # its end tag may be left out
        if self.hidden and self.open[-1][0] != "head":
            if tag not in VOID:  # all inside a hidden element is hidden and ends no block
                self.open.append((tag, 0.0, 0))
                self.hidden += tag in HIDDEN
                self.links += tag == "a"
            return
        if tag not in INLINE and tag not in HIDDEN:
            self.flush()
            if any(e[0] == "p" for e in self.open[-8:]):
                self.close_element("p")  # a paragraph ends where the next block begins
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        odds = self.open[-1][1] + ELEMENTS.get(tag, 0.0)
        if tag == "header" and any(e[0] == "article" for e in self.open):
            odds -= ELEMENTS["header"]  # the article's own heading
        given = dict(attrs)
        names = (given.get("class") or "").split() + ((given.get("id") or "").split() if tag not in TEXT_ELEMENTS else [])
        self.count += 1
        if tag not in ("html", "body") and any(map(names_boilerplate, names)):
            self.named.add(self.count)
        if tag not in ("html", "body") and given.get("role") in ROLES:
            odds += NAMED
        marked = given.get("role") == "main" or given.get("itemprop") == "articleBody"
        if marked:
            odds += ELEMENTS["main"]
        self.open.append((tag, odds, self.count))
        if marked or tag in ("article", "main"):
            self.around_article.update(number for name, _, number in self.open if name == "form")
            if self.around_first is None:
                self.around_first = {number for _, _, number in self.open}
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if not self.hidden and tag not in ("svg", "math"):
            self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML, but it does in drawings

    def close_element(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                for name, _, _ in self.open[i:]:
                    self.hidden -= name in HIDDEN
                    self.links -= name == "a"
                del self.open[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self.flush()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.close_element("head")
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def minimum_cut(source: list[int], sink: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in the smallest minimum cut.

    ``source`` and ``sink`` hold each node's capacities to the terminals, ``ties``
    (node, node, capacity) the edges that hold both ways. Flow is pushed along
    shortest paths. A search that meets no sink closes all nodes that it saw: no
    later path can leave them, so every node is closed at most once.
    """
    n = len(source)
    room: list[dict[int, int]] = [{} for _ in range(n)]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    direct = [min(a, b) for a, b in zip(source, sink)]
    more, less = [a - d for a, d in zip(source, direct)], [b - d for b, d in zip(sink, direct)]
    closed = [False] * n
    for start in range(n):
        while more[start] and not closed[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity and other not in came and not closed[other]:
                        came[other] = node
                        if less[other]:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came:
                    closed[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            push = min(more[start], less[end], *(room[b][a] for a, b in zip(path, path[1:])))
            for a, b in zip(path, path[1:]):
                room[b][a] -= push
                room[a][b] += push
            more[start] -= push
            less[end] -= push
    return closed


def _around_the_page(page: _Blocks) -> set[int]:
    """Doubtful elements that hold the page's own text.

    That is a form around an article, as some servers write them, and an element that holds the first
    article and most text of articles outside other such elements, whatever its name. Where no article is marked, it is any that holds
    nearly all text.
    """
    sizes: Counter[int] = Counter()
    in_articles: Counter[int] = Counter()
    total = marked = 0
    first = page.around_first or set()
    for text, odds, _, inside, doubtful in page.blocks:
        if odds > 0:
            total += len(text)
            sizes.update(dict.fromkeys(doubtful, len(text)))
            if inside and first.issuperset(doubtful):
                marked += len(text)
                in_articles.update(dict.fromkeys(doubtful, len(text)))
    whole = {e for e, size in sizes.items() if size >= WHOLE_PAGE * total and not (page.marked and e in page.named)}
    return page.around_article | whole | {e for e in first if 2 * in_articles[e] >= marked > 0}


def main_text(html: str | None) -> str:
    """The page's content blocks, white space as single blanks, one line each; empty if there are none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.flush()
    whole = _around_the_page(page)
    blocks = [(text, odds + (OUTSIDE if page.marked and not inside else 0) + DOUBTFUL * sum(e not in whole for e in doubtful),
               parent) for text, odds, parent, inside, doubtful in page.blocks]
    softplus = [math.log1p(math.exp(-abs(z))) for _, z, _ in blocks]
    source = [round(UNIT * (s + max(z, 0.0))) for s, (_, z, _) in zip(softplus, blocks)]
    sink = [round(UNIT * (s + max(-z, 0.0))) for s, (_, z, _) in zip(softplus, blocks)]
    ties = [(i, i + 1, round(UNIT * SMOOTH_NEXT)) for i in range(len(blocks) - 1)]
    last: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if parent in last:
            ties.append((last[parent], i, round(UNIT * SMOOTH_PARENT)))
        last[parent] = i
    kept = minimum_cut(source, sink, ties)
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each whole ``html`` (null: empty), and ``n_chars``, its code points.

    Columns of those two names are replaced, all others are kept.
    """
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    texts = pages.withColumn("text", F.pandas_udf(extract, "string")("html"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
