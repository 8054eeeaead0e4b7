"""Main text of web pages by wrapper induction.

Pages of one host and layout come from one template, so each is aligned with
one of them by simple tree matching, which finds the largest common part of two
trees that keeps the order of siblings. Texts that stay the same with most
articles are the template; the slots that vary are content. Where a page's
markup declares articles, they are the text, with all of their blocks; only one
that is nothing but template, such as a teaser that the host repeats beside a
longer article, is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.saved import saved
from reelmine.operators.joins import lookup_join

# With fewer different articles nothing tells a template from content.
LEAST_ARTICLES = 3
# An article is told from others by so many of its longest blocks, so that a changed advert makes no new one.
TELLING_BLOCKS = 3
# Hosts whose templates a task keeps at hand.
KEPT_HOSTS = 100
# Elements whose nesting makes a page's layout.
FRAMES = frozenset("body main article section div table td center".split())

# Elements nested deeper than this count as children of the last one above.
DEEPEST = 120

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template xmp".split())
# Elements that are never part of the article.
ASIDE = frozenset("head nav header footer aside form menu dialog".split()) | RAW
# The same, but they stand in a line of text.
ASIDE_INLINE = frozenset("button select svg object canvas audio video".split())
# Elements that stand in a line of text and don't end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Class names of articles that are readers' comments.
COMMENT = re.compile(r"(?:^|\s)(?:comments?|repl(?:y|ies))(?:[-_]?\d+)?(?:\s|$)")
# Elements that the start of a block element closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Words in a class, id or role that mark an element as something other than the article.
OTHER_PARTS = frozenset(
    """ad ads adv advert adverts advertisement advertising banner promo promoted promotion sponsor sponsored menu nav navbar navigation
    breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent gdpr notice notices notification popup modal overlay newsletter
    subscribe subscription signup login share sharing social related recommended recommendations comment comments reply replies respond
    disqus discussion widget toolbar pagination pager search contentinfo complementary""".split()
)


@dataclass
class Node:
    tag: str
    text: str = ""
    children: list[Node] = field(default_factory=list)
    other: bool = False
    main: bool = False
    # What tree matching knows of it: a number equal for equal subtrees, its weight, and its place in the template.
    print: int = 0
    size: int = 0
    place: int = -1
    constant: bool = False

    @property
    def flat(self) -> bool:
        """Whether it is a text or holds just one."""
        return self.tag == "#" or len(self.children) == 1 and self.children[0].tag == "#"


def is_other(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_INLINE or tag in ASIDE and not (tag == "header" and in_article):
        return True
    if not attributes or tag in ("body", "html", "main"):
        return False
    marks = " ".join(a or b or c for a, b, c in MARKS.findall(attributes)).lower()
    if tag == "article":
        return bool(COMMENT.search(marks))
    marks = re.sub(r"\b(?:has|no|with|without)[-_]+[a-z]+", "", marks)  # such as a page "has-sidebar"
    return bool(marks) and not OTHER_PARTS.isdisjoint(re.split(r"[^a-z]+", marks)) or bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes))


def parse(html: str) -> Node:
    """The page's tree. Text lies in leaves with the tag "#": one per unbroken run of inline content."""
    root = Node("#root")
    stack = [root]
    # The current line of text; below it, those interrupted by an inline element that is no part of the article.
    lines: list[list[str]] = [[]]
    muted: list[list] = []  # [element, elements of its name open inside]
    at, size = 0, len(html)

    def end_line() -> None:
        if lines[-1]:
            text = " ".join(unescape("".join(lines[-1])).split())
            if text:
                stack[-1].children.append(Node("#", text))
            lines[-1].clear()

    def close(k: int) -> None:
        while len(stack) > k:
            end_line()
            node = stack.pop()
            if muted and muted[-1][0] is node:
                muted.pop()
                lines.pop()

    while at < size:
        m = TOKEN.search(html, at)
        if not m:
            lines[-1].append(html[at:])
            break
        lines[-1].append(html[at : m.start()])
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        closing, attributes = m[1] or m[4], m[3] or m[6] or ""
        if tag in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else size
            continue
        if tag in INLINE or tag in ASIDE_INLINE:
            if tag == "br":
                lines[-1].append(" ")
            own = muted and muted[-1][0] is stack[-1] and stack[-1].tag == tag
            if closing:
                if own and muted[-1][1]:
                    muted[-1][1] -= 1
                elif own:
                    close(len(stack) - 1)
            elif own:
                muted[-1][1] += 1
            elif tag not in VOID and not attributes.endswith("/") and len(stack) < DEEPEST and is_other(tag, attributes, True):
                node = Node(tag, other=True)
                stack[-1].children.append(node)
                stack.append(node)
                muted.append([node, 0])
                lines.append([])
            continue
        end_line()
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    close(k)
                    break
            continue
        if stack[-1].tag == "p":
            close(len(stack) - 1)
        while stack[-1].tag in CLOSED_BY.get(tag, ()):
            close(len(stack) - 1)
        node = Node(tag, other=is_other(tag, attributes, any(s.tag in ("article", "main") for s in stack)), main=tag in ("article", "main") or 'role="main"' in attributes)
        stack[-1].children.append(node)
        if tag not in VOID and len(stack) < DEEPEST:
            stack.append(node)
    close(1)
    end_line()
    return root


def number_of(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def articles(node: Node) -> Iterator[Node]:
    """The elements that the page's markup declares to be its articles."""
    if node.main and not node.other:
        yield node
    elif not node.other:
        for c in node.children:
            yield from articles(c)


def blocks(node: Node) -> Iterator[str]:
    """The texts below ``node`` in page order, without what is marked as something else."""
    if node.tag == "#":
        yield node.text
    elif not node.other:
        for c in node.children:
            yield from blocks(c)


def prepared(node: Node) -> Node:
    """The tree without what is marked as something else, ready for matching."""
    node.children = [prepared(c) for c in node.children if not c.other]
    node.print = hash((node.tag, node.text, *(c.print for c in node.children)))
    node.size = 1 + bool(node.text) + sum(c.size for c in node.children)
    return node


def leaves(node: Node) -> Iterator[Node]:
    if node.tag == "#":
        yield node
    for c in node.children:
        yield from leaves(c)


class TreeMatcher:
    """Simple tree matching of a page with a template page; equal subtrees are matched as a whole."""

    def __init__(self):
        self.known: dict[tuple[int, int], np.ndarray] = {}

    def weight(self, a: Node, b: Node) -> int:
        """The size of the largest common part of two trees; nodes match by name, equal texts count more."""
        if a.tag != b.tag:
            return 0
        if a.print == b.print:
            return a.size
        if not a.children or not b.children:
            return 1
        first, last = self.equal_ends(a.children, b.children)
        same = sum(c.size for c in a.children[:first]) + sum(c.size for c in a.children[len(a.children) - last :])
        return 1 + same + int(self.table(a, b, first, last)[-1][-1])

    @staticmethod
    def equal_ends(a: list[Node], b: list[Node]) -> tuple[int, int]:
        """How many children are equal from the start, and from the end."""
        most = min(len(a), len(b))
        first = next((i for i in range(most) if a[i].print != b[i].print), most)
        last = next((i for i in range(most - first) if a[-1 - i].print != b[-1 - i].print), most - first)
        return first, last

    @staticmethod
    def between(a: Node, b: Node, first: int, last: int) -> tuple[list[Node], list[Node]]:
        return a.children[first : len(a.children) - last], b.children[first : len(b.children) - last]

    def table(self, x: Node, y: Node, first: int, last: int) -> np.ndarray:
        """The best total weight for each pair of beginnings of the children of two nodes, without their equal ends."""
        key = id(x), id(y)
        if key not in self.known:
            self.known[key] = self.weights(*self.between(x, y, first, last))
        return self.known[key]

    def weights(self, a: list[Node], b: list[Node]) -> np.ndarray:
        """The best total weight for each pair of beginnings of two lists of siblings."""
        places: dict[int, list[int]] = {}
        for j, y in enumerate(b):
            places.setdefault(y.print, []).append(j)
        # Elements that hold one text weigh the same with all others of their name, so only the rest is looked at singly.
        deep = [j for j, y in enumerate(b) if not y.flat]
        named = {tag: np.array([y.tag == tag for y in b], np.int64) for tag in {x.tag for x in a if x.flat}}
        rows = np.zeros((len(a) + 1, len(b) + 1), np.int64)
        for x, above, row in zip(a, rows, rows[1:]):
            weights = named[x.tag] * (x.size - 1) if x.flat else np.zeros(len(b), np.int64)
            for j in places.get(x.print, ()):
                weights[j] = x.size
            for j in deep if x.flat else range(len(b)):
                weights[j] = self.weight(x, b[j])
            np.maximum(above[1:], above[:-1] + weights, out=row[1:])
            np.maximum.accumulate(row, out=row)
        return rows

    def place(self, a: Node, b: Node) -> None:
        """Give each text of ``b`` the place of the text of ``a`` that it matches."""
        if a.flat and b.flat:
            (b.children or [b])[0].place = (a.children or [a])[0].place
            return
        first, last = self.equal_ends(a.children, b.children)
        pairs = [*zip(a.children[:first], b.children[:first]), *zip(a.children[len(a.children) - last :], b.children[len(b.children) - last :])]
        xs, ys = self.between(a, b, first, last)
        rows, i, j = self.table(a, b, first, last), len(xs), len(ys)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((xs[i], ys[j]))
        for x, y in pairs:
            self.place(x, y)


def template_tree(html: str) -> tuple[Node, list[str]]:
    """A template page's tree with numbered texts, and the texts."""
    tree = prepared(parse(html))
    texts = []
    for leaf in leaves(tree):
        leaf.place = len(texts)
        texts.append(leaf.text)
    return tree, texts


def aligned_texts(template: Node, page: Node) -> list[Node]:
    """The texts of ``page``, each with the place of the template's text that it matches, or -1."""
    TreeMatcher().place(template, page)
    return list(leaves(page))


def layout_of(tree: Node) -> int:
    """A number for the page's nesting of frame elements."""
    frames = set()

    def walk(node: Node, frame: str) -> None:
        if node.tag in FRAMES:
            frame = f"{frame}/{node.tag}"
            frames.add(frame)
        for c in node.children:
            if not c.other:
                walk(c, frame)

    walk(tree, "")
    return number_of(" ".join(sorted(frames)))


def main_text(html: str, templates: dict[int, tuple[Node, list[str], frozenset[int]]] | None = None) -> str:
    """The article's blocks in page order, parted by empty lines; "" if there are none.

    ``templates`` has the template of each layout: its tree, its texts, and the places of those that stay.
    """
    root = prepared(parse(html))
    if known := (templates or {}).get(layout_of(root)):
        tree, texts, constant = known
        for x in aligned_texts(tree, root):
            x.constant = x.place in constant and texts[x.place] == x.text
    declared = [list(leaves(a)) for a in articles(root)]
    if any(declared):
        # The longest one is the page's own article, even if the host repeats it.
        longest = max(declared, key=lambda a: sum(len(x.text) for x in a))
        return "\n\n".join(x.text for a in declared if a is longest or not all(x.constant for x in a) for x in a)
    return "\n\n".join(x.text for x in leaves(root) if not x.constant)


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without port; "" if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def told_article(root: Node) -> int:
    """A number for the article of a page, the same for its copies."""
    declared = [b for a in articles(root) for b in blocks(a)]
    telling = sorted(set(declared or blocks(root)), key=lambda t: (-len(t), t))[:TELLING_BLOCKS]
    return number_of("\n".join(telling))


def host_templates(pages: DataFrame) -> DataFrame:
    """The templates of each host (host, templates: layout, html of the template page, places of the texts that stay).

    They are learned from all pages. For each host and layout one page is the
    template page, and all others are aligned with it. Each different article
    counts once; copies of an article teach nothing.
    """

    def first_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first page of each host and layout in a batch."""
        for b in batches:
            b["layout"] = [layout_of(parse(html)) for html in b["html"]]
            yield b.groupby(["host", "layout"], as_index=False)["html"].min()

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each page, the places of the template's texts that it has too."""
        known: dict[str, dict[int, tuple[Node, list[str]]]] = {}
        for b in batches:
            rows = []
            for host, html, layouts, template_pages in zip(b["host"], b["html"], b["layouts"], b["templates"]):
                if host not in known:
                    if len(known) > KEPT_HOSTS:
                        known.clear()
                    known[host] = {n: template_tree(page) for n, page in zip(layouts, template_pages)}
                root = prepared(parse(html))
                layout = layout_of(root)
                tree, texts = known[host][layout]
                same = [x.place for x in aligned_texts(tree, root) if x.place >= 0 and texts[x.place] == x.text]
                rows.append((host, layout, told_article(root), number_of(html), same))
            yield pd.DataFrame(rows, columns=["host", "layout", "article", "page", "same"])

    group = ["host", "layout"]
    hosted = pages.where("html is not null").select(host_of(F.col("url")).alias("host"), "html")
    chosen = hosted.mapInPandas(first_pages, "host string, html string, layout bigint").groupBy(*group).agg(F.min("html").alias("html"))
    chosen = saved(chosen, "template_pages")
    of_host = chosen.groupBy("host").agg(F.collect_list(F.struct("layout", "html")).alias("t"))
    given = lookup_join(hosted, of_host, "host").select("host", "html", F.col("t.layout").alias("layouts"), F.col("t.html").alias("templates"))
    aligned = given.mapInPandas(compared, "host string, layout bigint, article bigint, page bigint, same array<int>")
    different = saved(aligned.groupBy(*group, "article").agg(F.min_by("same", "page").alias("same")), "different_pages")
    articles_of = different.groupBy(*group).agg(F.count(F.lit(1)).alias("articles")).where(F.col("articles") >= LEAST_ARTICLES)
    counts = different.select(*group, F.explode("same").alias("place")).groupBy(*group, "place").agg(F.count(F.lit(1)).alias("same"))
    stays = counts.join(articles_of, group).where("2 * same > articles")
    constant = stays.groupBy(*group).agg(F.collect_list("place").alias("places")).join(chosen, group)
    return constant.groupBy("host").agg(F.collect_list(F.struct("layout", "html", "places")).alias("templates"))


def extract_text(pages: DataFrame, templates: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's html in column ``name``, which replaces a column of that name; null html gives ""."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        known: dict[str, dict] = {}
        for hosts, htmls, layouts, template_pages, places in batches:
            texts = []
            for host, html, *found in zip(hosts, htmls, layouts, template_pages, places):
                if found[0] is not None and host not in known:
                    if len(known) > KEPT_HOSTS:
                        known.clear()
                    known[host] = {n: (*template_tree(page), frozenset(p.tolist())) for n, page, p in zip(*found)}
                texts.append(main_text(html, known.get(host)))
            yield pd.Series(texts, dtype=object)

    hosted = pages.withColumn("_host", host_of(F.col("url")))
    joined = lookup_join(hosted, templates.withColumnsRenamed({"host": "_host", "templates": "_templates"}), "_host", "left")
    text = extract("_host", F.coalesce("html", F.lit("")), "_templates.layout", "_templates.html", "_templates.places")
    return joined.withColumn(name, text).select(*dict.fromkeys([*pages.columns, name]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    found = extract_text(pages, saved(host_templates(pages), "host_templates"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
