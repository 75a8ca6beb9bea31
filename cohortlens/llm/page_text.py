"""The main text of web pages, by wrappers learnt from pages of the same host.

Pages of a host are aligned tree by tree: simple tree matching pairs the nodes
that keep label and order and have most in common below them.  Aligned places form
the wrapper.  What most pages have in the same place is template; what varies is
content.  Names of tags and classes are hints only: an article element counts if it
holds most of what varies, and a name like "sidebar" silences an element unless the
page's text is in it.

Pages that share most of their blocks and text with another are copies of it.  They count as one
page, so that an article does not become template by being repeated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import sent_if_small
from cohortlens.sources.storage import checkpoint_root

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
_SILENT = frozenset("head script style noscript template nav footer aside form button select textarea iframe svg "
                    "dialog menu object".split())
#: Silent elements that stand within a line, so that the text around them stays one block.
_WITHIN = frozenset("script style noscript template button select textarea iframe svg object".split())
_MAIN = frozenset(("article", "main"))
_NEVER_SILENT = _MAIN | {"html", "body"}
_CLOSES = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                          "main nav ol p pre section table ul".split()),
           "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
           "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
           "option": frozenset(("option",)), "head": frozenset(("body",))}
_NOISE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
                    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|"
                    r"sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False)
class Node:
    """An element; ``parts`` holds its texts and children in order."""

    tag: str
    name: str = ""
    silent: bool = False
    named: bool = False  # silent by its name only
    within: bool = False  # does not end the block around it
    parts: list = field(default_factory=list)
    content: int = 0  # equal for nodes of one task that hold the same texts and elements
    slot: Slot | None = None

    @property
    def label(self) -> tuple[str, str]:
        return self.tag, _DIGITS.sub("", self.name)

    @property
    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node) and not p.silent]


class _Tree(HTMLParser):
    """Builds the tree; inline elements melt into the block around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.nodes = [self.root]

    def handle_starttag(self, tag, attrs):
        given = dict(attrs)
        name = f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".strip()
        hidden = "hidden" in given
        named = tag not in _NEVER_SILENT and bool(name and _NOISE.search(name))
        inline = tag in _INLINE
        if inline and not named and not hidden and not self.open[-1].within:
            if tag == "br":
                self.open[-1].parts.append(" ")
            return
        if tag in ("html", "body") and tag in (n.tag for n in self.open):
            return
        while len(self.open) > 1 and tag in _CLOSES.get(self.open[-1].tag, ()):
            self.open.pop()
        silent = hidden or tag in _SILENT or (tag == "header" and not any(n.tag in _MAIN for n in self.open))
        node = Node(tag, name, silent or named, named and not silent, inline or tag in _WITHIN)
        self.open[-1].parts.append(node)
        self.nodes.append(node)
        if tag not in _VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.open[-1].tag == tag and len(self.open) > 1:
            self.open.pop()

    def handle_endtag(self, tag):
        if tag in _INLINE and not self.open[-1].within:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)


def parse(html: str | None) -> Node:
    """The tree of a page, in which elements are silent that hold none of its text."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    # A name silences nothing that holds the page's heading or all of its text.
    heading: set[int] = set()
    for node in reversed(tree.nodes):
        if node.tag in ("h1", "main") or any(id(p) in heading for p in node.parts):
            heading.add(id(node))
            node.silent &= not node.named
    while not any(True for _ in blocks(tree.root)):
        named = next((n for n in tree.nodes if n.silent and n.named), None)
        if named is None:
            break
        named.silent = False
    for node in reversed(tree.nodes):
        node.content = hash(tuple(p if isinstance(p, str) else (p.tag, p.content) for p in node.parts if p))
    return tree.root


def blocks(node: Node, skip: frozenset[int] = frozenset()) -> Iterator[tuple[str, Node]]:
    """The texts of a node's blocks in page order, each with the node that ends it.

    Silent nodes and those in ``skip`` are left out.
    """
    run: list[str] = []
    todo: list[tuple[object, Node]] = [(node, node)]
    while todo:
        part, owner = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        if part is None or not part.within:
            text = _SPACE.sub(" ", "".join(run)).strip()
            run = []
            if text:
                yield text, owner
        if part is not None and not part.silent and id(part) not in skip:
            todo.append((None, part))
            todo += [(p, part) for p in reversed(part.parts)]


@dataclass(eq=False)
class Slot:
    """A place of the wrapper: the pages that have it, and how many of them hold each content in it."""

    label: tuple[str, str]
    pages: int = 0
    contents: Counter = field(default_factory=Counter)
    children: list[Slot] = field(default_factory=list)

    def is_template(self, node: Node) -> bool:
        """Whether at least three pages, and most of those that have this place, hold the content of ``node`` in it."""
        n = self.contents[node.content]
        return n >= 3 and 2 * n > self.pages


class Matcher:
    """Simple tree matching of a wrapper and a page; each pair of nodes is compared once."""

    def __init__(self) -> None:
        self._common: dict[tuple[int, int], int] = {}

    def pairs(self, a: list, b: list) -> list[tuple[int, int]]:
        """The order-keeping pairs of alike nodes with most nodes in common below."""
        left, right, end = [x.label for x in a], [x.label for x in b], 0
        lo = next((i for i, (x, y) in enumerate(zip(left, right)) if x != y), min(len(a), len(b)))
        while end < min(len(a), len(b)) - lo and left[-1 - end] == right[-1 - end]:
            end += 1
        n, m = len(a) - lo - end, len(b) - lo - end
        out = [(i, i) for i in range(lo)]
        if n and m:
            best = [[0] * (m + 1) for _ in range(n + 1)]
            for i in range(n - 1, -1, -1):
                for j in range(m - 1, -1, -1):
                    alike = left[lo + i] == right[lo + j] and 1 + self.common(a[lo + i], b[lo + j])
                    best[i][j] = max(best[i + 1][j], best[i][j + 1], alike and best[i + 1][j + 1] + alike)
            i = j = 0
            while i < n and j < m:
                if best[i][j] == best[i + 1][j]:
                    i += 1
                elif best[i][j] == best[i][j + 1]:
                    j += 1
                else:
                    out.append((lo + i, lo + j))
                    i, j = i + 1, j + 1
        return out + [(len(a) - k, len(b) - k) for k in range(end, 0, -1)]

    def common(self, a: object, b: object) -> int:
        """Nodes that two alike nodes have in common below them, the lowest levels first."""
        known, todo = self._common, [(a, b)]
        while todo:
            x, y = todo[-1]
            key = (id(x), id(y))
            if key in known:
                todo.pop()
                continue
            left, right = x.children, y.children
            open_pairs = [(p, q) for p in left for q in right if p.label == q.label and (id(p), id(q)) not in known]
            if open_pairs:
                todo += open_pairs
                continue
            known[key] = sum(1 + known[id(left[i]), id(right[j])] for i, j in self.pairs(left, right))
            todo.pop()
        return known[id(a), id(b)]


def add_page(wrapper: Slot, page: Node, counts: bool) -> None:
    """Aligns a page with the wrapper, which grows by the places that it lacks; ``counts`` is false for copies."""
    matcher, todo = Matcher(), [(wrapper, page)]
    while todo:
        slot, node = todo.pop()
        node.slot = slot
        kids = node.children
        if counts:
            slot.pages += 1
            slot.contents.update({k.content for k in kids})
        if not kids:
            continue
        place = {j: slot.children[i] for i, j in matcher.pairs(slot.children, kids)}
        merged, after = [], 0
        for j, kid in enumerate(kids):
            if j in place:
                upto = slot.children.index(place[j], after) + 1
                merged += slot.children[after:upto]
                after = upto
            else:
                place[j] = Slot(kid.label)
                merged.append(place[j])
        slot.children = merged + slot.children[after:]
        todo += [(place[j], kid) for j, kid in enumerate(kids)]


def originals(pages: list[Node]) -> list[bool]:
    """For each page whether it is no copy: a copy shares most of its blocks and of its text with one before it."""
    known: list[dict[str, int]] = []
    out = []
    for page in pages:
        texts = {text: len(text) for text, _ in blocks(page)}
        size = sum(texts.values())
        shared = (texts.keys() & other.keys() for other in known)
        copy = any(2 * len(same) > len(texts) and 2 * sum(texts[t] for t in same) > size for same in shared)
        out.append(not copy)
        if not copy:
            known.append(texts)
    return out


def induce(pages: list[Node]) -> Slot:
    """The wrapper of some pages of a host; every node then knows its place."""
    wrapper = Slot(("html", ""))
    for page, original in zip(pages, originals(pages)):
        add_page(wrapper, page, original)
    return wrapper


def main_texts(pages: list[Node]) -> list[str]:
    """The content of pages that share a wrapper.

    If article elements hold most of it on these pages, the rest of a page is left
    out, unless the page has more text in places that few others have.
    """
    wrapper = induce(pages)
    shares, found = [0, 0], []
    for page in pages:
        template, articles, todo = set(), [], [(page, False)]
        inside: set[int] = set()
        while todo:
            node, within = todo.pop()
            if node.tag in _MAIN and not within:
                articles.append(node)
                within = True
            if within:
                inside.add(id(node))
            for kid in reversed(node.children):
                if node.slot.is_template(kid):
                    template.add(id(kid))
                else:
                    todo.append((kid, within))
        texts = list(blocks(page, frozenset(template)))
        in_articles = sum(len(t) for t, owner in texts if id(owner) in inside)
        elsewhere = sum(len(t) for t, owner in texts if id(owner) not in inside)
        rare = sum(len(t) for t, owner in texts if id(owner) not in inside and 2 * owner.slot.pages <= wrapper.pages)
        shares = [shares[0] + in_articles, shares[1] + elsewhere]
        found.append((page, texts, inside, in_articles, rare))
    out = []
    for page, texts, inside, in_articles, rare in found:
        if in_articles and shares[0] >= shares[1] and in_articles >= rare:
            texts = [(t, owner) for t, owner in texts if id(owner) in inside]
        out.append("\n".join(t for t, _ in texts or blocks(page)))
    return out


def extract(pages: DataFrame, together: int = 64) -> DataFrame:
    """Adds ``main_text`` to ``pages`` (``page_id``, ``url``, ``html``).

    About ``together`` pages of a host share a wrapper, so a large host is split
    over many tasks.  A null or empty html gives an empty text; pages without a
    host share wrappers too; repeated rows stay.
    """
    pages = pages.select("page_id", "url", "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    sizes = pages.groupBy(host.alias("host")).agg(F.ceil(F.count("*") / together).alias("groups"))
    schema = "page_id long, url string, main_text string"

    def run(group: pa.Table) -> pa.Table:
        texts = main_texts([parse(h.as_py()) for h in group.column("html")])
        return pa.table({"page_id": group.column("page_id"), "url": group.column("url"),
                         "main_text": pa.array(texts, pa.string())})

    return pages.withColumn("host", host).join(sent_if_small(sizes), "host") \
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), "groups")).repartition("host", "part") \
        .groupBy("host", "part").applyInArrow(run, schema)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    checkpoint_root(spark)
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
