"""Main text of web pages by wrapper induction.

Pages of one host with the same skeleton of containers come from one template.  A few pages of each template are aligned by
simple tree matching, the largest top-down mapping of two trees that keeps the order of children.  Nodes with the same text
on all of them belong to the template; slots with varying text are content.  The wrapper names the element that holds most
of the varying text.  It is then applied to every page of the template, without the texts that most of these pages have.

Elements that never hold an article, such as menus, forms or adverts, are left out by their tag or label.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.llm.dom import BLOCKS, RAW, Node, parse, text_blocks
from ringwise.session import materialize

NEVER_CONTENT = RAW | frozenset("head nav footer aside form button select menu template svg canvas object dialog".split())
COMMENTS = r"comments?|disqus|respond|reply|replies"
#: Whole names of a class, id or role that mark something other than the article, with usual additions.
OTHER_NAME = re.compile(rf"(?:(?:site|page|main|top|primary|global|cookie|share|post|user|reader)[-_])?(?:hidden|ads?|adsbygoogle|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|"
                        rf"breadcrumbs?|footer|sidebar|side-?bar|{COMMENTS}|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|"
                        r"social|related|recommend\w*|widget|masthead|site-?header|page-?header|toolbar|contentinfo|complementary|search)"
                        r"(?:[-_](?:area|bar|box|buttons|container|form|links|list|menu|section|wrapper|posts|articles|stories|slot|unit))?")
COMMENT_NAME = re.compile(rf"(?:{COMMENTS}|hidden)(?:[-_]\w+)?")
CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
SAMPLE_PAGES = 6


def is_other(node: Node) -> bool:
    """Whether a node's tag or one of its names tells that it holds no article; ``article`` and ``main`` are always kept."""
    if node.tag in NEVER_CONTENT:
        return True
    return bool(node.label) and node.tag not in ("body", "article", "main") and any(map(OTHER_NAME.fullmatch, node.label.split()))


def is_never_content(node: Node) -> bool:
    """Like ``is_other``, but of all names only those of comments and hidden parts count."""
    return is_other(node) and (node.tag in NEVER_CONTENT or any(map(COMMENT_NAME.fullmatch, node.label.split())))


def content_root(root: Node) -> Node:
    """The body of a page, or the page itself if it has none."""
    for node in root.elements:
        if node.tag == "body":
            return node
    return root


class Kind(NamedTuple):
    """What subtrees of one kind have in common; ``shape`` is the kind without texts, ``texts`` are those of all its nodes."""

    name: tuple[str, str]
    text: tuple[str, ...]
    children: tuple[int, ...]
    texts: frozenset[tuple[str, ...]]
    shape: int


class TreeMatcher:
    """Sizes of the largest matchings between the subtrees of two pages.

    Texts that stand on one page only cannot be equal, so subtrees that differ in nothing else are of one kind.  Each pair of
    kinds is compared once, and pairs without a common text by their shapes.  Long rows of similar children thus need few
    comparisons.  Sizes are counted in millionths of a node.
    """

    def __init__(self, a: Node, b: Node):
        pages = [[a], [b]]
        for page in pages:
            for node in page:
                page.extend(node.elements)
        texts = [{own_texts(node) for node in page} for page in pages]
        self.common = (texts[0] & texts[1]) - {()}
        self.numbers: dict[tuple, int] = {}
        self.kinds: list[Kind] = []
        self.sizes: dict[tuple[int, int], int] = {}
        self.kind_of: dict[int, int] = {}
        for page in pages:
            for node in reversed(page):
                text = own_texts(node)
                self.kind_of[id(node)] = self.number((node.tag, node.label), text if text in self.common else (), self.row(node))

    def row(self, node: Node) -> tuple[int, ...]:
        """The kinds of a node's children."""
        return tuple(self.kind_of[id(child)] for child in node.elements)

    def number(self, name: tuple[str, str], text: tuple[str, ...], children: tuple[int, ...]) -> int:
        key = name, text, children
        if key not in self.numbers:
            texts = frozenset([text] if text else []).union(*(self.kinds[c].texts for c in children))
            shape = self.number(name, (), tuple(self.kinds[c].shape for c in children)) if texts else len(self.kinds)
            self.numbers[key] = len(self.kinds)
            self.kinds.append(Kind(name, text, children, texts, shape))
        return self.numbers[key]

    def size(self, x: int, y: int) -> int:
        a, b = self.kinds[x], self.kinds[y]
        if a.texts.isdisjoint(b.texts):
            x, y = a.shape, b.shape
            a, b = self.kinds[x], self.kinds[y]
        if (x, y) not in self.sizes:
            total = 0
            if a.name == b.name:
                for pair in self.compared(a.children, b.children):
                    self.size(*pair)
                total = 1_000_000 + (a.text == b.text != ()) + self.align(a.children, b.children)[0]
            self.sizes[x, y] = total
        return self.sizes[x, y]

    def holders(self, row: tuple[int, ...]) -> dict[tuple[str, ...], list[int]]:
        """The different kinds of a row that have each text."""
        found = defaultdict(list)
        for kind in dict.fromkeys(row):
            for text in self.kinds[kind].texts:
                found[text].append(kind)
        return found

    def compared(self, left: tuple[int, ...], right: tuple[int, ...]) -> Iterator[tuple[int, int]]:
        """The pairs of kinds from which all sizes between two rows follow."""
        yield from product(*({self.kinds[kind].shape for kind in row} for row in (left, right)))
        holders = self.holders(right)
        for x in set(left):
            yield from ((x, y) for text in self.kinds[x].texts for y in holders.get(text, ()))

    def align(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, list[tuple[np.ndarray, np.ndarray]]]:
        """The largest sum of sizes over pairs in order, and for each place whether it is paired or the left child skipped."""
        best, steps = np.zeros(len(right) + 1, dtype=np.int64), []
        if not left or not right:
            return 0, steps
        number = {kind: i for i, kind in enumerate(dict.fromkeys(right))}
        places, holders, by_shape = np.array([number[kind] for kind in right]), self.holders(right), {}
        for x in left:
            shape = self.kinds[x].shape
            if shape not in by_shape:
                by_shape[shape] = np.array([self.size(shape, self.kinds[y].shape) for y in number], dtype=np.int64)
            sizes = by_shape[shape]
            if alike := {y for text in self.kinds[x].texts for y in holders.get(text, ())}:
                sizes = sizes.copy()
                for y in alike:
                    sizes[number[y]] = self.size(x, y)
            sizes = sizes[places]
            paired = np.where(sizes > 0, best[:-1] + sizes, -1)
            after = np.zeros_like(best)
            np.maximum.accumulate(np.maximum(paired, best[1:]), out=after[1:])
            steps.append((np.packbits(paired == after[1:]), np.packbits(best[1:] == after[1:])))
            best = after
        return int(best[-1]), steps

    def pairs(self, a: Node, b: Node) -> list[tuple[Node, Node]]:
        """The pairs of nodes of the largest matching of two trees whose roots match."""
        found = [(a, b)]
        for x, y in found:
            left, right = x.elements, y.elements
            steps = self.align(self.row(x), self.row(y))[1]
            i, j = len(left), len(right)
            while i and j:
                paired, skipped = (bits[(j - 1) // 8] >> (7 - (j - 1) % 8) & 1 for bits in steps[i - 1])
                if paired:
                    found.append((left[i - 1], right[j - 1]))
                i, j = i - bool(paired or skipped), j - bool(paired or not skipped)
        return found


def own_texts(node: Node) -> tuple[str, ...]:
    return tuple(c for c in node.children if isinstance(c, str) and not c.isspace())


def tree_matching(a: Node, b: Node) -> tuple[float, list[tuple[Node, Node]]]:
    """The size of the largest matching of two trees and its pairs of nodes.

    Among matchings of equal size, the one with more equal texts wins; each such text adds a millionth to the size.
    """
    if a.tag != b.tag or a.label != b.label:
        return 0, []
    matcher = TreeMatcher(a, b)
    return matcher.size(matcher.kind_of[id(a)], matcher.kind_of[id(b)]) / 1_000_000, matcher.pairs(a, b)


def own_text(node: Node) -> str:
    return " ".join(text_blocks(node, is_other))


def steps_to(root: Node, wanted: Node) -> list[list]:
    """The way from ``root`` to a node: tag, label and number among its equals at each step."""
    for node in root.elements:
        if node is wanted or (below := steps_to(node, wanted)):
            equals = [n for n in root.elements if (n.tag, n.label) == (node.tag, node.label)]
            return [[node.tag, node.label, next(i for i, n in enumerate(equals) if n is node)], *([] if node is wanted else below)]
    return []


def induce_wrapper(pages: list[str]) -> dict:
    """The wrapper of pages from one template: ``path`` to the content element, and whether its text ``varies``.

    All pages are aligned with the one of middle length.  A text is fixed if four in five of them have it at its place.
    """
    roots = [content_root(parse(page)) for page in sorted(pages, key=len)]
    model = roots.pop(len(roots) // 2)
    aligned = [dict((id(x), y) for x, y in tree_matching(model, other)[1]) for other in roots]
    sizes: dict[tuple, int] = {}

    def varying(node: Node, skip=is_other) -> int:
        """Characters below a node whose text differs between the pages."""
        if (id(node), skip) not in sizes:
            inner = [c for c in node.elements if c.tag in BLOCKS]
            if skip(node):
                size = 0
            elif inner:
                size = sum(varying(c, skip) for c in inner)
            else:
                text = own_text(node)
                same = [own_text(pairs[id(node)]) == text for pairs in aligned if id(node) in pairs]
                size = 0 if aligned and sum(same) >= 0.8 * len(aligned) else len(text)
            sizes[id(node), skip] = size
        return sizes[id(node), skip]

    place = model
    while place.tag != "article":
        inner = [c for c in place.elements if c.tag in CONTAINERS]
        # An element with most of the varying text is the article, whatever its name.
        best = max(inner, key=lambda c: varying(c, is_never_content), default=None)
        if best is None or not is_other(best) or 2 * varying(best, is_never_content) <= varying(place, is_never_content):
            best = max((c for c in inner if not is_other(c)), key=varying, default=None)
            share = 1.0 if place.tag == "main" else 0.6  # a title beside the longest part belongs to the article
            if best is None or not varying(best) or varying(best) < share * varying(place):
                break
        place = best
    return {"path": steps_to(model, place), "varies": varying(place) > 0}


def text_mark(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def skeleton(root: Node) -> int:
    """A hash of the containers of a page, without their number and the digits in their labels.

    What stands inside an article is not part of it.
    """
    found = set()
    open_nodes = [(root, "")]
    while open_nodes:
        node, above = open_nodes.pop()
        for child in node.elements:
            if child.tag in ("article", "main", "section", "div") and not is_other(child):
                name = f"{above}>{child.tag} {re.sub('[0-9]+', '', child.label)}"
                found.add(name)
                if child.tag != "article":
                    open_nodes.append((child, name[-500:]))
    return text_mark("\n".join(sorted(found)))


def extract(html: str, wrapper: dict | None, fixed: frozenset[int] = frozenset()) -> str:
    """The article of a page: its blocks joined by line breaks, empty if there is none.

    Blocks whose marks are in ``fixed`` are left out.  A page without wrapper is its own template, and one that the
    wrapper does not fit is read as a whole.  Headers count only inside an article.
    """
    place = root = content_root(parse(html))
    for tag, label, number in (wrapper or induce_wrapper([html]))["path"]:
        equals = [n for n in place.elements if (n.tag, n.label) == (tag, label)]
        if number >= len(equals):
            place = root
            break
        place = equals[number]
    inside = place.tag in ("article", "main")
    blocks = text_blocks(place, lambda n: is_other(n) or (n.tag == "header" and not inside))
    if not blocks and place is not root:
        blocks = text_blocks(root, lambda n: is_other(n) or n.tag == "header")
    return "\n".join(b for b in blocks if not fixed or text_mark(b) not in fixed)


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url.cast("string"), r"^[^/?#]*//([^/?#]*)", 1), F.lit("")))


def skeleton_of(html: pa.Array) -> pa.Array:
    return pa.array([skeleton(content_root(parse(page.as_py() or ""))) for page in html], pa.int64())


def outline_of(html: pa.Array) -> pa.Array:
    """The skeleton of each page and the marks of its different texts."""
    skeletons, texts = [], []
    for page in html:
        root = content_root(parse(page.as_py() or ""))
        skeletons.append(skeleton(root))
        texts.append(sorted({text_mark(t) for t in text_blocks(root, lambda n: n.tag in NEVER_CONTENT)}))
    return pa.StructArray.from_arrays([pa.array(skeletons, pa.int64()), pa.array(texts, pa.list_(pa.int64()))], ["skeleton", "texts"])


def induce_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, skeleton, wrapper, fixed) for every template with two different pages or more.

    The wrapper comes from up to ``SAMPLE_PAGES`` pages, those with the smallest hashes in as many lots, so no template's
    pages are gathered.  ``fixed`` has the marks of texts that four in five of all its different pages have.
    """
    template = ["host", "skeleton"]
    html, mark = F.col(html_col).cast("string"), F.xxhash64(F.col(html_col))
    outlines = pages.where(F.length(F.trim(html_col)) > 0).select(host_of(F.col(url_col)).alias("host"), mark.alias("mark"), F.arrow_udf(outline_of, "struct<skeleton:long,texts:array<long>>")(html).alias("outline"))
    outlines = materialize(outlines.select("host", "mark", "outline.*").dropDuplicates(["host", "mark"]), "page-outlines")
    lot = F.pmod("mark", F.lit(SAMPLE_PAGES))
    groups = outlines.groupBy(*template).agg(F.count("*").alias("n"), *[F.min(F.when(lot == i, F.col("mark"))).alias(f"m{i}") for i in range(SAMPLE_PAGES)])
    groups = materialize(groups.where("n > 1"), "templates")
    chosen = materialize(groups.select(*template, F.explode(F.array(*[f"m{i}" for i in range(SAMPLE_PAGES)])).alias("mark")).where("mark IS NOT NULL"), "sample-pages")
    found = pages.select(host_of(F.col(url_col)).alias("host"), mark.alias("mark"), html.alias("html")).join(chosen, ["host", "mark"])

    def induce(key, rows: pd.DataFrame) -> pd.DataFrame:
        samples = rows.drop_duplicates("mark").sort_values("mark")["html"].tolist()
        return pd.DataFrame({"host": [key[0]], "skeleton": [key[1]], "wrapper": [json.dumps(induce_wrapper(samples))]})

    # Copies of a sampled page are dropped before they could meet in one task.
    wrappers = found.dropDuplicates(["host", "mark"]).groupBy(*template).applyInPandas(induce, "host string, skeleton long, wrapper string")
    # Three pages or fewer may agree by chance.
    counts = outlines.select(*template, F.explode("texts").alias("text")).groupBy(*template, "text").agg(F.count("*").alias("times")).where("times > 3")
    fixed = counts.join(groups.select(*template, "n"), template).where("5 * times >= 4 * n").groupBy(*template).agg(F.array_sort(F.collect_list("text")).alias("fixed"))
    return wrappers.join(fixed, template, "left")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replaces the HTML of every row by ``text``, the article alone, and ``n_chars``, its number of characters.

    Null and empty pages have an empty text.  Pages without a host count as pages of one host.
    """
    wrappers = materialize(induce_wrappers(pages, url_col, html_col), "wrappers")
    wrappers = wrappers.select(F.col("host").alias("_host"), F.col("skeleton").alias("_skeleton"), F.col("wrapper").alias("_wrapper"), F.col("fixed").alias("_fixed"))
    pages = pages.drop("text", "n_chars") if html_col != "text" else pages
    kept = [c for c in pages.columns if c != html_col]
    keyed = pages.withColumns({"_host": host_of(F.col(url_col)), "_skeleton": F.arrow_udf(skeleton_of, "long")(F.col(html_col).cast("string"))})
    joined = keyed.join(wrappers, ["_host", "_skeleton"], "left")

    @F.arrow_udf("string")
    def read(html: pa.Array, host: pa.Array, skeletons: pa.Array, wrapper: pa.Array, fixed: pa.Array) -> pa.Array:
        known: dict[tuple, tuple] = {}
        out = []
        for i, (page, *template) in enumerate(zip(html, host.to_pylist(), skeletons.to_pylist())):
            if (key := tuple(template)) not in known:
                found = json.loads(wrapper[i].as_py() or "null")
                known[key] = found, frozenset(fixed[i].as_py() or ()) if found and found["varies"] else frozenset()
            out.append(extract(page.as_py() or "", *known[key]))
        return pa.array(out, pa.string())

    read_text = joined.withColumn("_text", read(F.col(html_col).cast("string"), "_host", "_skeleton", "_wrapper", "_fixed"))
    return read_text.select(*kept, F.col("_text").alias("text"), F.char_length("_text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
