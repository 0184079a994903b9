"""Main text of web pages by wrapper induction.

Pages of one host share a layout.  Their block trees are aligned by simple tree
matching into one template, whose nodes record what stood there on all pages:
a node that most pages have, always with the same text or outside of articles
with one of very few, is part of the template;
any other node is a slot, also one that a single page has.  Slots that are menus, notices or the like, by their
names or because on most pages their text is mostly links, are left out; the
others hold the pages' content.  If a page has content in an article, only that
counts on this page.

Templates are built in every task for the hosts it meets and then merged with
the same alignment, so a host may have any number of pages.

Defined results: a null or empty page has an empty text; a host with few
distinct pages has no constant nodes; pages without a host share one template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from feedstar.llm.batches import slices, strings
from feedstar.llm.page_blocks import ARTICLE, Block, Page, left_out, parse_page
from feedstar.llm.tables import spare_name, stored
from feedstar.llm.url_templates import url_host

# Distinct pages that need to have a text before it can be template text.
LEAST_PAGES = 8
# Template text may have this many wordings, each needing as many pages.
WORDINGS = 4
# A block that this share of a host's pages have repeats there.
REPEAT_SHARE = 0.2
# The templates of a host are merged in this many groups first.
MERGE_GROUPS = 64
MENU_LINK_SHARE = 0.6
_HOSTS_HELD, _SHAPES_HELD = 5_000, 2_000


def _smallest(held: list[int], new: list[int], n: int) -> list[int]:
    """The ``n`` smallest different values of two sorted lists."""
    if not new or (len(held) == n and new[0] >= held[-1]):
        return held
    return sorted({*held, *new})[:n]


@dataclass(eq=False)
class Node:
    """A template node and what stood there: the smallest hashes of the different texts and of the pages with them."""

    name: str
    # Pages whose text here is mostly links.
    menus: int = 0
    # Pages with text here, copies included.
    n_pages: int = 0
    texts: list[int] = field(default_factory=list)
    pages: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)

    def add(self, menus: int, n_pages: int, texts: list[int], pages: list[int]) -> None:
        self.menus += menus
        self.n_pages += n_pages
        self.texts = _smallest(self.texts, texts, WORDINGS + 1)
        self.pages = _smallest(self.pages, pages, WORDINGS * LEAST_PAGES)

    def stats(self) -> list:
        return [self.menus, self.n_pages, self.texts, self.pages]

    def dump(self) -> list:
        return [self.name, *self.stats(), [c.dump() for c in self.children]]

    @classmethod
    def load(cls, data: list) -> Node:
        return cls(*data[:-1], [cls.load(c) for c in data[-1]])


def _match(tree: Block | Node, template: Node) -> tuple[int, list[tuple]]:
    """Simple tree matching of two trees whose roots match: its size and the matched children.

    Children are aligned in order so that the matched subtrees are largest.
    """
    rows, columns = tree.children, template.children
    if [c.name for c in rows] == [c.name for c in columns]:
        found = [(a, b, *_match(a, b)) for a, b in zip(rows, columns)]
        return 1 + sum(f[2] for f in found), found
    best = [[(0, None)] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, a in enumerate(rows, 1):
        for j, b in enumerate(columns, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda x: x[0])
            if a.name == b.name:
                size, inner = _match(a, b)
                if best[i - 1][j - 1][0] + size > best[i][j][0]:
                    best[i][j] = (best[i - 1][j - 1][0] + size, (a, b, size, inner, best[i - 1][j - 1][1]))
    size, last = best[-1][-1]
    found = []
    while last:
        found.append(last[:4])
        last = last[4]
    return 1 + size, found[::-1]


def align(tree: Block | Node, template: Node, grow: bool) -> dict[int, Node]:
    """The template node of each node of the tree, by ``id``.

    With ``grow``, nodes without a match are added to the template after their
    left neighbour; otherwise they have none.
    """
    out: dict[int, Node] = {}

    def walk(a: Block | Node, b: Node, found: list[tuple]) -> None:
        out[id(a)] = b
        matched = {id(x): (y, inner) for x, y, _, inner in found}
        at = 0
        for child in a.children:
            if id(child) in matched:
                node, inner = matched[id(child)]
                at = b.children.index(node) + 1
                walk(child, node, inner)
            elif grow:
                node = Node(child.name)
                b.children.insert(at, node)
                at += 1
                walk(child, node, [])

    walk(tree, template, _match(tree, template)[1])
    return out


class HostTemplate:
    """The growing template of one host."""

    def __init__(self, root: Node | None = None, n_pages: int = 0):
        self.root = root or Node("")
        self.n_pages = n_pages
        self.shapes: dict[tuple, list[Node]] = {}

    def add_page(self, page: Page) -> None:
        shape = page.shape()
        order = _preorder(page.root)
        if shape not in self.shapes:
            if len(self.shapes) >= _SHAPES_HELD:
                self.shapes.clear()
            nodes = align(page.root, self.root, grow=True)
            self.shapes[shape] = [nodes[id(b)] for b in order]
        place = {id(b): node for b, node in zip(order, self.shapes[shape])}
        found: dict[Node, list[tuple[str, int]]] = {}
        for block, text, linked in page.runs:
            found.setdefault(place[id(block)], []).append((text, linked))
        whole = xxh3_64_intdigest("\n".join(text for _, text, _ in page.runs))
        for node, runs in found.items():
            value = xxh3_64_intdigest("\n".join(text for text, _ in runs))
            menu = sum(linked for _, linked in runs) >= MENU_LINK_SHARE * sum(len(text) for text, _ in runs)
            node.add(int(menu), 1, [value], [whole])
        self.n_pages += 1

    def merge(self, other: HostTemplate) -> None:
        nodes = align(other.root, self.root, grow=True)
        for node in _preorder(other.root):
            nodes[id(node)].add(*node.stats())
        self.n_pages += other.n_pages

    def dump(self) -> str:
        return json.dumps([self.root.dump(), self.n_pages], separators=(",", ":"))

    @classmethod
    def load(cls, data: str) -> HostTemplate:
        root, n_pages = json.loads(data)
        return cls(Node.load(root), n_pages)

    def wrapper(self) -> str:
        """The template reduced to names and, for each node, whether its text is left out and whether it repeats."""

        def reduce(node: Node, in_article: bool) -> tuple[list, int]:
            in_article = in_article or _tag(node) in ARTICLE
            inner = [reduce(c, in_article) for c in node.children]
            # Pages with text in the node or below it, at least.
            seen = max([node.n_pages, *(n for _, n in inner)])
            wordings = len(node.texts)
            few = wordings == 1 or (wordings <= WORDINGS and not in_article)
            constant = few and len(node.pages) >= LEAST_PAGES * wordings and 2 * node.n_pages > self.n_pages
            repeats = self.n_pages < LEAST_PAGES or seen >= REPEAT_SHARE * self.n_pages
            dropped = constant or 2 * node.menus > node.n_pages
            return [node.name, int(dropped), int(repeats), [tree for tree, _ in inner]], seen

        return json.dumps(reduce(self.root, False)[0], separators=(",", ":"))


def _tag(node: Block | Node) -> str:
    return node.name.partition(" ")[0]


def _preorder(root: Block | Node) -> list:
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        out.append(node)
        waiting.extend(reversed(node.children))
    return out


class Wrapper:
    """Extracts the content of a host's pages."""

    def __init__(self, data: str):
        def load(item: list) -> Node:
            # Here ``menus`` says whether the node's text is left out, ``n_pages`` whether it repeats.
            return Node(item[0], menus=item[1], n_pages=item[2], children=[load(c) for c in item[3]])

        self.root = load(json.loads(data))
        self.shapes: dict[tuple, list[int]] = {}

    def _places(self, root: Block) -> list[int]:
        """For each block in order: 0 if it is left out, 1 for content and 2 for content in an article."""
        nodes = align(root, self.root, grow=False)
        out: list[int] = []

        def walk(block: Block, seen: bool, in_article: bool) -> None:
            node = nodes.get(id(block))
            seen = seen and not left_out(block.name, in_article, node is None or bool(node.n_pages))
            in_article = in_article or _tag(block) in ARTICLE
            # A block that the template lacks is content.
            dropped = node is not None and node.menus
            out.append(1 + in_article if seen and not dropped else 0)
            for child in block.children:
                walk(child, seen, in_article)

        walk(root, True, False)
        return out

    def extract(self, page: Page) -> str:
        shape = page.shape()
        if shape not in self.shapes:
            if len(self.shapes) >= _SHAPES_HELD:
                self.shapes.clear()
            self.shapes[shape] = self._places(page.root)
        place = {id(b): p for b, p in zip(_preorder(page.root), self.shapes[shape])}
        wanted = max((place[id(block)] for block, _, _ in page.runs), default=0) or 1
        return "\n".join(text for block, text, _ in page.runs if place[id(block)] == wanted)


@lru_cache(maxsize=5_000)
def _wrapper(data: str) -> Wrapper:
    return Wrapper(data)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``_host`` and ``wrapper`` for every host of ``pages`` (``_host``, ``_html``)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts: dict[str, HostTemplate] = {}

        def out() -> pa.RecordBatch:
            columns = [pa.array(hosts, pa.string()), pa.array([t.dump() for t in hosts.values()], pa.string())]
            return pa.RecordBatch.from_arrays(columns, names=["_host", "template"])

        for part in slices(batches, "_html"):
            for host, html in zip(part["_host"].to_pylist(), strings(part["_html"])):
                hosts.setdefault(host, HostTemplate()).add_page(parse_page(html))
            if len(hosts) > _HOSTS_HELD:
                yield out()
                hosts.clear()
        yield out()

    def merged(table: pa.Table) -> HostTemplate:
        first, *others = table["template"].to_pylist()
        out = HostTemplate.load(first)
        for data in others:
            out.merge(HostTemplate.load(data))
        return out

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        if table.num_rows == 1:
            return table.select(["_host", "template"])
        return pa.table({"_host": [key[0].as_py()], "template": [merged(table).dump()]})

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"_host": [key[0].as_py()], "wrapper": [merged(table).wrapper()]})

    # A host has one small template from each task; with very many tasks no single one merges them all.
    partial = pages.mapInArrow(build, "_host string, template string").withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
    grouped = partial.groupBy("_host", "_group").applyInArrow(merge, "_host string, template string")
    return grouped.groupBy("_host").applyInArrow(finish, "_host string, wrapper string")


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """The pages with their main text in column ``text`` instead of the HTML."""
    kept = [c for c in pages.columns if c not in (html, text)]
    host_name, html_name, wrapper_name = (spare_name(pages, name) for name in ("_host", "_html", "_wrapper"))
    rows = pages.select(*kept, url_host(F.col(url)).alias(host_name), F.col(html).alias(html_name))
    wrappers = stored(induce_wrappers(rows.select(F.col(host_name).alias("_host"), F.col(html_name).alias("_html"))), "wrappers")
    # Spark sends the wrappers to all tasks if they are small, else pages meet them by host.
    joined = rows.join(wrappers.toDF(host_name, wrapper_name), host_name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, html_name):
            pairs = zip(part[wrapper_name].to_pylist(), strings(part[html_name]))
            found = [_wrapper(w).extract(parse_page(h)) for w, h in pairs]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found, pa.string())], names=[*kept, text])

    return joined.mapInArrow(run, StructType([*(rows.schema[c] for c in kept), StructField(text, StringType())]))
