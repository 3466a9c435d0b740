"""Extract the main text of web pages with a style tree for each site.

All pages of a host are merged into one tree of nodes: an element's path of tags and classes. A node whose content and
presentation hardly vary from page to page is template, not text. Its importance is the entropy of both, from 0 (always
the same) to 1 (always different). A block of text stays if its branch is important enough; standing in a marked article
speaks for it, and standing beside the article that holds most of the page's text speaks against it. Elements that their
tag, class or role declares to be navigation, adverts, forms and the like are removed, as those may differ on every page,
unless they hold the page's article or most of its text. Comments, footers and consent notices are never text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import stored
from larder.sources.files import read_table

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
CLUTTER_TAGS = set("aside audio button canvas dialog footer form head iframe menu nav noscript object script select style "
                   "svg template textarea title video".split())
#: Text in these is never the page's, whatever its length.
NO_TEXT_TAGS = CLUTTER_TAGS - {"aside", "form"}
CLUTTER_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
                    "reply replies share sharing sidebar social sponsor sponsored subscribe widget".split())
#: What these name is never the page's text either.
NO_TEXT_WORDS = set("comment comments consent cookie cookies disqus footer replies reply".split())
#: With one of these, a name tells how a page is laid out or set up, not what the element is: has-sidebar, comments-open.
STATE_WORDS = set("closed disabled enabled has no open with without".split())
#: Inside an article, importance alone decides on these, whatever they are called.
PROSE_TAGS = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
CLOSES_P = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
               "main menu nav ol p pre section table ul".split())
CLOSES_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}
#: A node is judged once it holds text so often on a host (a repeat within a page counts once), and removed below this importance.
LEAST_COUNT = 20
LEAST_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9
#: What an article's mark adds to the importance of a block or takes from it, and the importance of nodes seen too rarely.
MARK_WEIGHT = 0.25
UNKNOWN_IMPORTANCE = 0.5
#: Elements nested deeper than this belong to the node above them.
DEEPEST = 50
BROADCAST_BYTES = 4 << 20


@lru_cache(maxsize=10_000)
def _describe(tag: str, classes: str, others: str, hidden: bool) -> tuple[str, bool, bool]:
    """An element's label in the tree, whether it declares itself to be clutter, and whether it never holds the page's text."""
    names = [set(re.split(r"[^a-z0-9]+", name)) for name in f"{classes} {others}".lower().split()]
    words = set().union(*(name for name in names if not name & STATE_WORDS))
    named = tag not in ("html", "body", "article", "main")
    clutter = tag in CLUTTER_TAGS or hidden or named and bool(words & CLUTTER_WORDS)
    return ".".join([tag, *sorted(classes.split())]), clutter, tag in NO_TEXT_TAGS or named and bool(words & NO_TEXT_WORDS)


def _print(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class Page(HTMLParser):
    """A page's blocks of text and its elements, without clutter.

    A block has its element's path, its mark (1 in an article, -1 beside articles that hold most of the words, otherwise 0)
    and its text. A node has an element's path and its hashed content and presentation.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = [["", "", 0, 0, 0, []]]  # tag, path, clutter, article, first block, children
        self.above = [0]  # for each clutter element, the one around it; the first stands for none, -1 for text never kept
        self.articles = [0]  # for each outermost article, the clutter element around it; the first stands for none
        self.found: list[tuple[str, int, list[tuple[int, str]]]] = []
        self.elements: list[tuple[str, int, int, int, str]] = []
        self.pieces: list[tuple[int, str]] = []
        self.feed(html)
        self.close()
        while len(self.stack) > 1:
            self._leave()
        self._end_block()
        self._judge()

    def _end_block(self) -> None:
        if any(text and not text.isspace() for _, text in self.pieces):
            holder = next(x for x in reversed(self.stack) if x[0] not in INLINE)
            self.found.append((holder[1], holder[3], self.pieces))
        self.pieces = []

    def _leave(self) -> None:
        if self.stack[-1][0] not in INLINE:
            self._end_block()
        tag, path, clutter, _, first, children = self.stack.pop()
        if clutter >= 0 and tag not in INLINE and first < len(self.found) and len(self.stack) <= DEEPEST:
            self.elements.append((path, clutter, first, len(self.found), " ".join(children)))

    def _holders(self) -> set[int]:
        """Clutter elements that hold the page's article or most of its text, and so are none."""
        within, inside = [0] * len(self.above), [0] * len(self.articles)
        for _, article, pieces in self.found:
            for clutter, text in pieces:
                size = len("".join(text.split()))
                within[clutter] += size
                if clutter == self.articles[article]:
                    inside[article] += size
        if any(size and not clutter for size, clutter in zip(inside[1:], self.articles[1:])):
            return {0}
        open_text, total = within[0], sum(within)
        for at in range(len(within) - 1, 0, -1):
            within[self.above[at]] += within[at]
        holders = {at for at in range(1, len(within)) if 2 * within[at] > total} | {0}
        largest = max(range(len(inside)), key=lambda at: inside[at] if at else 0)
        at = self.articles[largest] if inside[largest] > open_text else 0
        while at:
            holders.add(at)
            at = self.above[at]
        return holders

    def _judge(self) -> None:
        holders = self._holders() if len(self.above) > 1 else {0}
        kept = [True]
        for at in range(1, len(self.above)):
            kept.append(at in holders and kept[self.above[at]])
        texts = [" ".join("".join(text for clutter, text in pieces if kept[clutter]).split()) for _, _, pieces in self.found]
        words = [len(text.split()) for text in texts]
        beside = -1 if 2 * sum(n for n, (_, article, _) in zip(words, self.found) if article) > sum(words) else 0
        self.blocks = [(path, 1 if article else beside, text) for text, (path, article, _) in zip(texts, self.found) if text]
        self.nodes = {(path, _print(content), _print(style)) for path, clutter, first, end, style in self.elements
                      if kept[clutter] and (content := " ".join(filter(None, texts[first:end])))}

    def _close(self, tags: set[str], within: set[str]) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] in within:
                return
            if self.stack[at][0] in tags:
                while len(self.stack) > at:
                    self._leave()
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES_P:
            self._close({"p"}, {"article", "section", "div", "td", "li", "button"})
        if tag in CLOSES_SAME:
            self._close(CLOSES_SAME[tag], HOLDS[tag])
        if tag in EMPTY:
            if tag in ("br", "hr"):
                self.pieces.append((0, " "))
            return
        if tag not in INLINE:
            self._end_block()
        above = self.stack[-1]
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")}
        hidden = "hidden" in named or named.get("aria-hidden") == "true"
        label, clutter, never = _describe(tag, named.get("class", ""), f"{named.get('id', '')} {named.get('role', '')}", hidden)
        inside, article = above[2], above[3]
        if article and tag in PROSE_TAGS and not hidden:
            clutter = never = False
        if never:
            inside = -1
        elif inside >= 0 and (clutter or tag == "header" and not article):
            self.above.append(inside)
            inside = len(self.above) - 1
        if tag in ("article", "main") and not article and inside >= 0:
            self.articles.append(inside)
            article = len(self.articles) - 1
        above[5].append(label)
        self.stack.append([tag, above[1] if tag in INLINE or len(self.stack) > DEEPEST else f"{above[1]}/{label}", inside, article, len(self.found), []])

    def handle_endtag(self, tag: str) -> None:
        if tag not in EMPTY:
            self._close({tag}, set() if tag in INLINE else {"article"} - {tag} if tag == "p" else set())

    def handle_data(self, data: str) -> None:
        if self.stack[-1][2] >= 0:
            self.pieces.append((self.stack[-1][2], data))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("path", pa.string()), ("mark", pa.int32()), ("text", pa.string())])
    node = pa.struct([("path", pa.string()), ("content", pa.int64()), ("style", pa.int64())])
    rows = lambda kind, values: [dict(zip(kind.names, v)) for v in values]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            pages = [Page(html or "") for html in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([rows(block, p.blocks) for p in pages], pa.list_(block)),
                 pa.array([rows(node, p.nodes) for p in pages], pa.list_(node))], ["page_id", "url", "blocks", "nodes"])


def host_of(url: Column) -> Column:
    """The lower-case host of a url; empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:]*://([^/?#]*)", 1)), F.lit(""))


def site_templates(parsed: DataFrame) -> DataFrame:
    """The importance of each host's paths: host and tree."""
    nodes = parsed.select("host", F.explode("nodes").alias("node")).select("host", "node.*")
    kinds = F.array(F.struct(F.lit(CONTENT_WEIGHT).alias("weight"), F.col("content").alias("value")),
                    F.struct(F.lit(1 - CONTENT_WEIGHT).alias("weight"), F.col("style").alias("value")))
    counts = nodes.select("host", "path", F.explode(kinds).alias("kind")).groupBy("host", "path", "kind").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    return (
        counts.groupBy("host", "path", F.col("kind.weight").alias("weight"))
        .agg(total.alias("total"), F.when(total > 1, entropy).otherwise(1).alias("entropy"))
        .filter(F.col("total") >= LEAST_COUNT)
        .groupBy("host", "path").agg(F.sum(F.col("weight") * F.col("entropy")).alias("importance"))
        .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("path", "importance"))).alias("tree"))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Each page's page_id, url, text and n_chars.

    ``pages`` has ``page_id``, ``url`` and ``html``; further columns are ignored and repeated rows stay. A null or
    empty page has an empty text. Blocks are joined by one space in page order, and white space in a block becomes one
    space.
    """
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        _parse, "page_id bigint, url string, blocks array<struct<path string, mark int, text string>>, "
                "nodes array<struct<path string, content bigint, style bigint>>")
    parsed = stored(parsed.withColumn("host", host_of(F.col("url"))), "parsed-pages")
    templates = stored(site_templates(parsed), "site-templates")
    size = templates.agg(F.sum(F.length(F.concat_ws("", "tree.path")) + 8 * F.size("tree") + F.length("host"))).first()[0] or 0
    sites = F.broadcast(templates) if size <= BROADCAST_BYTES else templates
    tree = F.coalesce("tree", F.array().cast("array<struct<path:string,importance:double>>"))

    def importance(block: Column) -> Column:
        """The least importance on the way to a block; of a node that is not in the tree, little is known."""
        branch = F.filter(tree, lambda node: F.startswith(F.concat(block["path"], F.lit("/")), F.concat(node["path"], F.lit("/"))))
        known = F.exists(branch, lambda node: node["path"] == block["path"])
        least = F.coalesce(F.array_min(F.transform(branch, lambda node: node["importance"])), F.lit(1.0))
        return F.when(known, least).otherwise(F.least(least, F.lit(UNKNOWN_IMPORTANCE)))

    text = F.filter("blocks", lambda block: importance(block) + MARK_WEIGHT * block["mark"] >= LEAST_IMPORTANCE)
    return (
        parsed.drop("nodes").join(sites, "host", "left")
        .select("page_id", "url", F.array_join(F.transform(text, lambda block: block["text"]), " ").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, folder, "pages"))
