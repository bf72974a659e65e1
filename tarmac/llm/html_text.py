"""Main text of web pages, by deducing the template that pages of one site share.

Elements are told apart by their path from the root. Paths that occur equally often
in each of a site's pages form an equivalence class; a class is valid if its elements
keep their order. Valid classes nest into the site's template. What the template
encloses are slots, and the main text is what fills the slots of its article, less
menus, adverts and comments.

Pages are sorted by host and read in groups of at most 64, so a host with a third of
all pages is spread over many tasks and no task holds more than one group.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.urls import host_of

GROUP_PAGES, GROUP_CHARS = 64, 1 << 24

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|textarea|svg)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>|[^<]+|<""", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag of the key ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS |= dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), {"p"})
CLOSED = frozenset("article aside body div footer form main nav section table td ul ol".split())
ASIDE = frozenset("aside button dialog footer head label menu nav select".split())
#: These, and forms, are asides unless they turn out to enclose the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|footer|menu|navigation|nav|navbar|newsletter|notice|popup|promo\w*"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?:$|[\s_-])", re.I)


class _Page:
    """The elements of a page (counts and order of their paths) and its texts (path, whether a new block begins, text)."""

    def __init__(self, html: str, site: _Site):
        self.count, self.order, self.texts = Counter(), {}, []
        stack, fresh = [(0, "")], True
        for token in TOKEN.finditer(html):
            name = token[3]
            if name is None:
                if token[0][0] != "<" or token[0] == "<":
                    self.texts.append((stack[-1][0], fresh, token[0]))
                    fresh = False
                continue
            name = name.lower()
            fresh |= name not in INLINE
            if token[2]:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][1] == name or name not in CLOSED and stack[i][1] in CLOSED), 0)
                if at and stack[at][1] == name:
                    del stack[at:]
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][1] in ENDS.get(name, ()):
                    del stack[i:]
                elif stack[i][1] in CLOSED:
                    break
            path = site.path(stack[-1][0], name, " ".join(x.strip("\"'") for x in NAMED.findall(token[4])))
            self.count[path] += 1
            self.order.setdefault(path, len(self.order))
            if name not in VOID:
                stack.append((path, name))


class _Site:
    """Element paths of a group of pages, as numbers; path 0 is the root."""

    def __init__(self):
        self.numbers, self.parent, self.name = {}, [0], [""]
        #: Whether an element is always an aside, may be one by its own name, and counts as one.
        self.always, self.maybe, self.aside = [False], [False], [False]

    def path(self, parent: int, name: str, names: str) -> int:
        key = (parent, name, names)
        if key not in self.numbers:
            self.numbers[key] = len(self.parent)
            self.parent.append(parent)
            self.name.append(name)
            self.always.append(self.always[parent] or name in ASIDE)
            self.maybe.append(name == "form" or bool(ASIDE_NAMES.search(names)))
            self.aside.append(self.aside[parent] or self.always[-1] or self.maybe[-1])
        return self.numbers[key]

    def above(self, path: int) -> Iterator[int]:
        """The path and all that enclose it."""
        while path:
            yield path
            path = self.parent[path]
        yield 0

    def encloses_article(self, page: _Page) -> set[int]:
        """Possible asides that hold nearly all of the page's text, or its article element and more text than lies outside of asides."""
        held = Counter()
        for path, _, text in page.texts:
            if not self.always[path]:
                held[path] += len(text.strip())
        free = sum(n for path, n in held.items() if not self.aside[path])
        for path in sorted(page.count, reverse=True):
            held[self.parent[path]] += held[path]
        marked = [x for x, n in page.count.items() if n == 1 and self.name[x] in ("article", "main") and not self.maybe[x]]
        around = set(self.above(max(marked, key=held.__getitem__))) if marked else set()
        return {x for x in page.count if self.maybe[x] and held[x] and (10 * held[x] >= 9 * held[0] or x in around and held[x] > free)}

    def tell_asides(self, pages: list[_Page]) -> None:
        """Count possible asides as such, but for those that enclose the article in most pages that have them."""
        having = Counter(x for page in pages for x in page.count if self.maybe[x])
        enclosing = Counter(x for page in pages for x in self.encloses_article(page))
        for x in range(1, len(self.parent)):
            self.aside[x] = self.aside[self.parent[x]] or self.always[x] or self.maybe[x] and 2 * enclosing[x] <= having[x]

    def template(self, pages: list[_Page]) -> set[int]:
        """Paths of the valid equivalence classes with one element a page: what encloses the slots."""
        classes = defaultdict(list)
        for path in set().union(*(p.count for p in pages)):
            classes[tuple(p.count[path] for p in pages)].append(path)
        nested = {0}
        for vector, paths in classes.items():
            holders = [p for p, n in zip(pages, vector) if n]
            if max(vector) > 1 or 2 * len(holders) < len(pages):
                continue
            paths.sort(key=holders[0].order.get)
            if all(p.order[a] < p.order[b] for p in holders for a, b in zip(paths, paths[1:])):
                nested.update(paths)
        return nested

    def article(self, pages: list[_Page]) -> int:
        """The template's path whose slots hold the main text."""
        template = self.template(pages)
        for name in ("article", "main"):
            marked = [x for x in template if self.name[x] == name and not self.aside[x]]
            if marked:
                return min(marked)
        held = Counter()
        for page in pages:
            for path, _, text in page.texts:
                above = list(self.above(path))
                if not self.aside[path] and not any(self.name[x] in ("a", "header") for x in above):
                    held.update({x: len(text.strip()) for x in above if x in template})
        return max((x for x in held if 10 * held[x] >= 9 * held[0]), default=0)

    def texts(self, page: _Page, article: int) -> list[str]:
        """Blocks of text in the article."""
        blocks, new = [], True
        for path, fresh, text in page.texts:
            new |= fresh
            if self.aside[path] or article not in self.above(path):
                continue
            if new:
                blocks.append([])
            blocks[-1].append(unescape(text))
            new = False
        return [joined for parts in blocks if (joined := " ".join("".join(parts).split()))]


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each of some pages of one site."""
    site = _Site()
    parsed = [_Page(html, site) for html in pages]
    site.tell_asides(parsed)
    article = site.article(parsed)
    found = []
    for page in parsed:
        own = article if article == 0 or page.count[article] else site.article([page])
        found.append(" ".join(site.texts(page, own)))
    return found


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``text`` has the article's blocks in page order, joined by one space, with
    character references decoded and white space within a block made one space.
    It is empty for a null or empty page. Pages without url form a site of their
    own. Rows that repeat are all returned; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, host, size = [], None, 0

        def extracted() -> pa.RecordBatch:
            texts = main_texts([row[3] or "" for row in group])
            columns = [[row[1] for row in group], [row[2] for row in group], texts, [len(t) for t in texts]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64()))], names=["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and (row[0] != host or len(group) >= GROUP_PAGES or size >= GROUP_CHARS):
                    yield extracted()
                    group, size = [], 0
                group.append(row)
                host, size = row[0], size + len(row[3] or "")
        if group:
            yield extracted()

    rows = pages.select(host_of(F.col(url_column)).alias("host"), F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    place = F.xxhash64("page_id", "url")
    rows = rows.repartitionByRange("host", place).sortWithinPartitions("host", place)
    return rows.mapInArrow(read, "page_id bigint, url string, text string, n_chars bigint")
