"""The main text of web pages, by the style tree of their site.

The pages of a host are merged into one tree, whose nodes are the elements
with equal tags and classes from the root down.  A node's importance is the
information that it carries, in bits.  For content, that is how surprising it
is on a page of the host: a notice on all pages has none, one of four equally
frequent headings has two.  For presentation, an element with a class or id of
its own, it is the entropy of all that stands in such elements, so that rare
wordings of a notice go with the usual one.  Branches below LEAST_BITS are
removed, on hosts of any size.  So are those that their own markup calls
navigation, advertising or the like.  If the page marks an article, only that
counts, and the tree removes no more than branches within it.  Pages with equal
texts count as one, as copies of an article would otherwise look like a notice.
A host with a single page has nothing to compare and relies on markup alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.work import store

# Branches with less information go.  One bit is what an element on every second page carries.
LEAST_BITS = 1.0

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
RAW = set("script style textarea title noscript iframe template svg math".split())
ASIDE = set("head nav footer aside form menu dialog button select object".split()) | RAW
# Classes and ids, or their parts before the first hyphen or underscore.
ASIDE_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
                  "menu breadcrumb breadcrumbs sidebar footer cookie cookies consent notice popup modal newsletter subscribe "
                  "comment comments disqus share sharing social related widget toolbar pagination pager".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search form alert dialog".split())
# In an article, these say what the text beside them is about; they go only with a larger branch.
LABELS = set("h1 h2 h3 h4 h5 h6 caption th td dt".split())
# A start tag ends an open element of these.
ENDS = {tag: {tag} for tag in ("li", "option", "tr")} | {tag: {"dt", "dd"} for tag in ("dt", "dd")} | {tag: {"td", "th"} for tag in ("td", "th")}

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")


class _Node:
    __slots__ = ("tag", "path", "hard", "aside", "doubt", "article", "main", "first", "whole", "content", "own")

    def __init__(self, tag: str, path: int, hard: bool, aside: bool, doubt: bool, article: bool, main: bool,
                 first: int = 0, own: bool = False):
        self.tag, self.path, self.aside, self.main, self.first = tag, path, aside, main, first
        # hard: set aside with any article in it; doubt: in an article that stands in an element set aside by its name.
        self.hard, self.doubt, self.article = hard, doubt, article
        self.whole, self.content = False, []  # whole: is or contains a marked article
        self.own = own  # has a class or id


@dataclass(slots=True)
class _Block:
    text: str
    main: bool
    article: bool
    doubt: bool
    common: bool = False


class Page:
    """Walks over a page once; gives its blocks of text and the nodes of its tree.

    ``common`` holds the nodes to remove, by their path or their content.
    """

    def __init__(self, source: str, common: frozenset[int] = frozenset()):
        self.common, self.blocks, self.nodes, self.text = common, [], set(), []
        self.stack = [_Node("", 0, False, False, False, False, False)]
        at = 0
        while tag := TAG.search(source, at):
            self._add(source[at:tag.start()])
            at, name = tag.end(), (tag[2] or "").lower()
            if name and tag[1]:
                self._end(name)
            elif name:
                self._begin(name, tag[3])
                if name in RAW and not tag[3].endswith("/"):
                    end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                    at = end.start() if end else len(source)
        self._add(source[at:])
        while len(self.stack) > 1:
            self._close()
        self._flush()

    def _add(self, text: str) -> None:
        node = self.stack[-1]
        if text and not node.aside:
            self.text.append(text)
            if not text.isspace():
                node.content.append(text)

    def _flush(self) -> None:
        """End a block of text."""
        if self.text:
            text = " ".join(html.unescape("".join(self.text)).split())
            if text:
                node = self.stack[-1]
                self.blocks.append(_Block(text, node.main, node.article, node.doubt))
            self.text = []

    def _begin(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._flush()
            if any(node.tag == "p" for node in self.stack[-4:]):
                self._end("p")
        for open_tag in ENDS.get(tag, ()):
            if self.stack[-1].tag == open_tag:
                self._close()
        parent = self.stack[-1]
        if tag in VOID:
            return
        values = {}
        if attributes.strip():
            values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        names = f"{values.get('class', '')} {values.get('id', '')}".lower()
        path = xxhash.xxh3_64_intdigest(f"{parent.path} {tag} {names}") - 2**63
        marked = tag in ("article", "main") or values.get("role") == "main"
        main = parent.main or marked
        article = parent.article or tag == "article"
        words = {re.split("[_-]", name)[0] for name in names.split()}
        named = not words.isdisjoint(ASIDE_WORDS) or not parent.main and "header" in words
        aside = (tag in ASIDE or values.get("role") in ASIDE_ROLES or "hidden" in values
                 or "display:none" in values.get("style", "").replace(" ", "") or not parent.main and tag == "header")
        page = tag in ("html", "body", "main")
        # Names such as sidebar-layout also stand on elements around the article, which then counts all the same.
        hard = parent.hard or not page and (aside or named and parent.article)
        doubt = parent.doubt or marked and parent.aside
        aside = hard or not marked and (parent.aside or named and not page)
        self.stack.append(_Node(tag, path, hard, aside, doubt, article, main, len(self.blocks), not names.isspace()))
        if marked:
            for node in self.stack:
                node.whole = True

    def _end(self, tag: str) -> None:
        if any(node.tag == tag for node in self.stack):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        if self.stack[-1].tag not in INLINE:
            self._flush()
        node = self.stack.pop()
        if node.content:
            content = xxhash.xxh3_64_intdigest("\0".join([str(node.path), *node.content])) - 2**63
            self.stack[-1].content.append(str(content))
            if node.tag not in INLINE and not node.whole and not (node.main and node.tag in LABELS):
                self.nodes.add((content, node.path if node.own else None))
                if content in self.common or node.own and node.path in self.common:
                    for block in self.blocks[node.first:]:
                        block.common = True
        return node.tag

    def main_text(self) -> str:
        """The blocks of the article if the page marks one, else all that aren't set aside.

        An article within an element named like a sidebar counts if there is no other.
        Common branches stay if they are most of a marked article, or all of another
        page: then it is a new version of one that the host has elsewhere.
        """
        sure = any(block.article and not block.doubt for block in self.blocks)
        main = [block for block in self.blocks if block.main and not (block.doubt and sure)]
        blocks = main or self.blocks
        rest = [block for block in blocks if not block.common]
        size = sum(len(block.text) for block in rest)
        if not size or main and 2 * size < sum(len(block.text) for block in main):
            rest = blocks
        return "\n".join(block.text for block in rest)


NODES = pa.list_(pa.struct([("content", pa.int64()), ("path", pa.int64())]))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [Page(source) for source in batch["html"].to_pylist()]
        texts = [xxhash.xxh3_128_digest(page.main_text()) for page in pages]
        nodes = [[{"content": content, "path": path} for content, path in sorted(page.nodes, key=lambda node: node[0])] for page in pages]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(texts, pa.binary()), pa.array(nodes, NODES)], names=["host", "text", "nodes"])


def common_branches(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, html), the nodes of its style tree with less than LEAST_BITS of information.

    Both kinds of nodes stand on more than half of the host's distinct pages, so
    a host has at most a few times as many as one of its pages.
    """
    trees = pages.where("host != '' AND html IS NOT NULL").mapInArrow(
        _nodes, "host string, text binary, nodes array<struct<content: long, path: long>>")
    trees = store(trees.groupBy("host", "text").agg(F.min("nodes").alias("nodes")), "style-trees")
    sizes = store(trees.groupBy("host").agg(F.count("*").alias("pages")).where("pages > 1"), "host-sizes")
    contents = store(trees.select("host", F.explode("nodes").alias("node")).groupBy("host", "node.path", "node.content")
                     .agg(F.count("*").alias("seen")), "contents")
    n, total = F.col("seen"), F.sum("seen")
    paths = (contents.where("path IS NOT NULL").groupBy("host", "path")
             .agg(F.max(n).alias("seen"), (F.log2(total) - F.sum(n * F.log2(n)) / total).alias("bits"))
             .where(F.col("bits") < LEAST_BITS))
    nodes = contents.select("host", F.col("content").alias("node"), "seen").unionByName(paths.select("host", F.col("path").alias("node"), "seen"))
    # What stands on one page only is never common, so most nodes of a large host don't enter the join.
    return (nodes.where("seen > 1").join(sizes, "host").where(F.log2(F.col("pages") / n) < LEAST_BITS)
            .groupBy("host").agg(F.collect_list("node").alias("common")))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(source or "", frozenset(common or ())).main_text()
                 for source, common in zip(batch["html"].to_pylist(), batch["common"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html): page_id, url and text.

    Blocks stand in page order with a line feed between them, and white space
    within a block is one space.  A null or empty page has an empty text.
    Pages without a host in their url, or alone on their host, are judged by
    their own markup.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html",
                         F.lower(F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1), F.lit(""))).alias("host"))
    common = store(common_branches(pages.select("host", "html")), "common-branches")
    return (pages.join(common, "host", "left").select("page_id", "url", "html", "common")
            .mapInArrow(_extract, "page_id long, url string, text string"))
