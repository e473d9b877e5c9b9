"""The main text of web pages, after removing what a site repeats on its pages.

Every element that holds text is hashed with all it contains. Spark counts on how many
different pages of a host each hash occurs; elements found on many are the site's
template and go. Pages with the same longest text count once, since an article shown
under several addresses is no template. Elements that say what they are (menus, adverts, forms, comments) go
as well, since a host with few pages shows no repetition. A name or form says nothing
where it holds the article or most of the text, as layout wrappers do. Paragraphs of an article stay
even if they recur: they are quotations, not template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.texts import with_long_texts
from marketlake.llm.url_filter import host_of
from marketlake.runtime import cut_lineage

TEMPLATE_PAGES = 5  # different pages of a host, with different main contents, on which a template element occurs
TEMPLATE_SHARE = 0.01  # of the host's pages, at least
# On so many pages and half of the host, an element is template even if it is each page's longest text.
WIDESPREAD_PAGES = 20

PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd figcaption caption td th address".split())
CONTAINERS = frozenset(
    "html body head div section article main nav header footer aside form ul ol dl table thead tbody tfoot tr"
    " figure fieldset details dialog script style noscript template select textarea button iframe object svg title".split()
)
NEVER_TEXT = frozenset(
    "head script style noscript template nav footer aside select textarea button iframe object svg dialog".split()
)
# Words in class, id or role that name something other than the article.
NOT_ARTICLE = re.compile(
    r"(?<![a-z])(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|menu|modal|nav|"
    r"navbar|navigation|newsletter|notices?|popup|promo|related|replies|share|sharing|sidebar|social|"
    r"sponsor(ed)?|subscribe|toolbar|widget|complementary|contentinfo|search)(?![a-z])"
)
# Start tags that end an open element of the given kinds.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LINE_ENDS = frozenset("br hr img wbr".split())


class _Element:
    __slots__ = ("tag", "marked", "named", "article", "blocks", "digest")

    def __init__(self, tag: str, marked: bool, named: tuple[int, ...], article: int):
        self.tag, self.marked, self.named, self.article, self.blocks = tag, marked, named, article, []
        self.digest = blake2b(tag.encode(), digest_size=8)


class PageBlocks(HTMLParser):
    """Collects a page's blocks as [text, in article, marked as other than text, hashes].

    "In article" is 2 inside <article>, 1 elsewhere inside <main>, else 0.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.names: list[set[str]] = []  # of each element whose name says that it is no article
        self.block_names: list[tuple[int, ...]] = []  # those around each block, by number
        self.open = [_Element("", False, (), 0)]
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        while len(self.open) > 1:
            self.end_element()
        self.mark_named()

    def mark_named(self) -> None:
        """Mark blocks in elements with telling names, except where these hold most of the text."""
        rows = [(len(b[0]), b[1], names) for b, names in zip(self.blocks, self.block_names) if not b[2]]
        level = max((article for _, article, _ in rows), default=0)
        rows = [(size, names) for size, article, names in rows if article == level]
        half = sum(size for size, _ in rows) / 2
        held, together = Counter(), Counter()
        for size, names in rows:
            held.update(dict.fromkeys(names, size))
        telling = {n for n in range(len(self.names)) if held[n] <= half}
        # Some sites give every piece of their text the same such name.
        for size, names in rows:
            together.update(dict.fromkeys({word for n in names if n in telling for word in self.names[n]}, size))
        telling = {n for n in telling if any(together[word] <= half for word in self.names[n])}
        for block, names in zip(self.blocks, self.block_names):
            block[2] = block[2] or not telling.isdisjoint(names)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            top = self.open[-1]
            block = [text, top.article, top.marked, []]
            self.blocks.append(block)
            self.block_names.append(top.named)
            top.blocks.append(block)
            top.digest.update(text.encode("utf-8", "surrogatepass") + b"\n")

    def end_element(self) -> None:
        element = self.open.pop()
        if not element.blocks:
            return
        digest = element.digest.digest()
        holds_article = any(article for _, article, _, _ in element.blocks) and not self.open[-1].article
        if element.tag not in PARAGRAPHS and not holds_article:
            for block in element.blocks:
                block[3].append(int.from_bytes(digest, "little", signed=True))
        self.open[-1].blocks.extend(element.blocks)
        self.open[-1].digest.update(digest)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in LINE_ENDS:
            self.text.append(" ")
        if tag not in PARAGRAPHS and tag not in CONTAINERS:
            return
        self.end_block()
        closed = ENDS_OPEN.get(tag, set())
        while self.open[-1].tag == "p" or self.open[-1].tag in closed or (tag == "body" and self.open[-1].tag == "head"):
            self.end_element()
        parent = self.open[-1]
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        article = max(parent.article, {"article": 2, "main": 1}.get(tag, 0))
        marked = parent.marked or tag in NEVER_TEXT or (tag == "header" and not parent.article)
        words = {found[0] for found in NOT_ARTICLE.finditer(names)} | ({"form"} if tag == "form" else set())
        named = parent.named
        if words and tag not in ("html", "body", "article", "main"):
            named += (len(self.names),)
            self.names.append(words)
        self.open.append(_Element(tag, marked, named, article))

    def handle_endtag(self, tag: str) -> None:
        if tag in PARAGRAPHS or tag in CONTAINERS:
            self.end_block()
            if any(element.tag == tag for element in self.open):
                while self.open[-1].tag != tag:
                    self.end_element()
                self.end_element()

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start : start + 500]
            blocks = []
            for html in part["html"]:
                found = PageBlocks(html or "").blocks
                whole = any(article and not marked for _, article, marked, _ in found)
                blocks.append(
                    [
                        {"text": text if (article or not whole) and not marked else None, "within": within}
                        for text, article, marked, within in found
                    ]
                )
            yield part[["page_id", "url", "host"]].assign(blocks=blocks)


def main_texts(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages (page_id, url, html)``.

    Blocks follow each other in page order, one per line; white space inside a block is
    one space. Where a page marks its article, only the article counts. A null or empty
    page, and one without main text, gives an empty text. Pages without a host form one
    host. Exact copies of a page count as one page of their host. Repeated rows stay.
    """
    rows = with_long_texts(pages).select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    id_type = rows.schema["page_id"].dataType.simpleString()
    parsed = rows.mapInPandas(
        _parse,
        f"page_id {id_type}, url string, host string, blocks array<struct<text: string, within: array<long>>>",
    )
    parsed = cut_lineage(spark, parsed.withColumn("row", F.monotonically_increasing_id()), "blocks")
    page = F.xxhash64("blocks").alias("page")
    texts = F.filter("blocks", lambda b: b["text"].isNotNull())
    longest = F.array_max(
        F.transform(
            texts, lambda b: F.named_struct(F.lit("chars"), F.length(b["text"]), F.lit("hash"), F.xxhash64(b["text"]))
        )
    )
    elements = parsed.select(
        "host",
        page,
        longest["hash"].alias("content"),
        F.explode(F.array_distinct(F.flatten("blocks.within"))).alias("element"),
    )
    template = (
        elements.distinct()
        .groupBy("host", "element")
        .agg(F.count("*").alias("pages"), F.count_distinct("content").alias("contents"))
        .where(F.col("pages") >= TEMPLATE_PAGES)
        .join(parsed.select("host", page).distinct().groupBy("host").agg(F.count("*").alias("host_pages")), "host")
        .where(F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
        .where(
            (F.col("contents") >= TEMPLATE_PAGES)
            | ((F.col("pages") >= WIDESPREAD_PAGES) & (2 * F.col("pages") >= F.col("host_pages")))
        )
        .select("host", "element")
    )
    # Where a page marks its article, its texts seldom lie in an element that could be
    # template. Only pages with texts that do are shuffled.
    doubtful = F.array_distinct(F.flatten(texts["within"]))
    unsure = parsed.where(F.size(doubtful) > 0)
    repeated = (
        unsure.select("row", "host", F.explode(doubtful).alias("element"))
        .join(template, ["host", "element"])
        .groupBy("row")
        .agg(F.collect_set("element").alias("template"))
    )
    kept = F.filter(
        "blocks",
        lambda b: b["text"].isNotNull() & ~F.coalesce(F.arrays_overlap(b["within"], "template"), F.lit(False)),
    )
    sure = parsed.where(F.size(doubtful) == 0).withColumn("template", F.lit(None).cast("array<long>"))
    return (
        unsure.join(repeated, "row", "left")
        .unionByName(sure)
        .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
    )
