"""Main text of web pages by wrapper induction.

Each page is reduced to its text blocks and the tree of elements that hold them, in which equal
children of an element count once. The trees of all pages of a host are laid on top of each other
from the root down, so that every place is compared on all pages that have it, whatever else their
layouts hold. A place that holds the same text on every page is part of the template; places whose
text varies are content, unless their elements say that they hold menus, adverts or the like.

What an element says of itself can be wrong: a class may describe the page around a sidebar. No
element counts as an aside that contains the page's article or, where none is marked, most of the
text that varies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from mentionflow.llm.tables import table
from mentionflow.llm.url_reputation import url_host
from mentionflow.session import materialize

#: Elements within running text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
NO_TEXT = set("audio button canvas datalist head iframe noscript object script select style svg template textarea title video".split())
#: Elements made for what surrounds the main text; so is a header outside an article.
ASIDE = set("aside dialog footer nav".split())
#: Classes, ids and roles that say the same of an element.
ASIDE_NAMES = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
                  "contentinfo cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
                  "notices pagination popup promo related replies reply search share sharing sidebar social sponsor sponsored "
                  "subscribe toolbar widget "
                  "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu "
                  "main-nav main-navigation nav-menu related-articles related-posts share-buttons site-footer site-header "
                  "site-navigation social-links widget-area".split())
#: A start tag that ends an open element of the same kind.
CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
#: Block elements that an open paragraph doesn't survive.
ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
                     "section table ul".split())
#: Elements nested more deeply belong to the one at this depth.
DEEPEST = 40


class PageBlocks(HTMLParser):
    """Text blocks of a page, each with its place in the tree of elements and the aside around it."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        # A place is known by the labels from the root down to it.
        self.places: dict[tuple[int, str], int] = {}
        # Of each aside the one around it, and whether its tag says so; the first is the page itself.
        self.asides: list[tuple[int, bool]] = [(0, False)]
        # Of each outermost article its tag and the aside around it; the first stands for none.
        self.articles: list[tuple[str, int]] = [("", 0)]
        # Open elements: tag, depth, place, aside, article; an aside of -1 has no text.
        self.open: list[tuple[str, int, int, int, int]] = [("page", 0, 0, 0, 0)]
        self.blocks: list[tuple[int, int, int, str]] = []
        self.parts: list[str] = []
        self.opened: Counter[str] = Counter()
        # What looks like a tag after the last ">" is text; the parser would look for its end again and again.
        whole, ending, rest = (html or "").rpartition(">")
        self.feed(whole + ending + rest.replace("<", "&lt;"))
        self.close()
        self.end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which has no meaning in pages."""
        return self.rawdata.find(">", i) + 1 or -1

    def close_elements(self, first: int) -> None:
        """Close the open element at place ``first`` and all within it."""
        self.opened.subtract(x[0] for x in self.open[first:])
        del self.open[first:]

    def open_element(self, *element) -> None:
        self.opened[element[0]] += 1
        self.open.append(element)

    def end_block(self) -> None:
        if self.parts:
            _, _, place, aside, article = self.open[-1]
            if aside >= 0 and (text := " ".join("".join(self.parts).split())):
                self.blocks.append((place, aside, article, text))
            self.parts = []

    def handle_data(self, data: str) -> None:
        self.parts.append(data)

    def aside_of(self, tag: str, names: str, attrs: list) -> int:
        """The aside that text within a new element belongs to."""
        _, _, _, aside, article = self.open[-1]
        if aside < 0 or tag in NO_TEXT:
            return -1
        by_tag = tag in ASIDE or (tag == "header" and not article)
        if tag in ("html", "body", "main") or not (by_tag or tag == "form" or not ASIDE_NAMES.isdisjoint(names.split()) or any(k == "hidden" for k, _ in attrs)):
            return aside
        self.asides.append((aside, by_tag))
        return len(self.asides) - 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID and tag in INLINE:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower() if attrs else ""
        if tag in INLINE:
            if (aside := self.aside_of(tag, names, attrs)) != self.open[-1][3]:  # its text must not run into the block around it
                self.end_block()
                _, depth, place, _, article = self.open[-1]
                self.open_element(tag, depth, place, aside, article)
            return
        self.end_block()
        if tag in VOID:
            return
        closing = CLOSING.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        while self.open[-1][0] in closing:
            self.close_elements(len(self.open) - 1)
        aside = self.aside_of(tag, names, attrs)
        _, depth, place, _, article = self.open[-1]
        if depth < DEEPEST:
            label = tag + "".join(f".{w}" for w in sorted(set(re.findall(r"[a-z]+", names)))) if names else tag
            if (place, label) not in self.places:
                self.places[place, label] = xxhash.xxh3_64_intdigest(label, place)
            depth, place = depth + 1, self.places[place, label]
        if tag in ("article", "main") and (not article or (tag == "main" and self.articles[article][0] != "main")):
            self.articles.append((tag, aside))
            article = len(self.articles) - 1
        self.open_element(tag, depth, place, aside, article)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE and self.open[-1][0] != tag:
            return
        self.end_block()
        if self.opened[tag]:
            self.close_elements(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag))

    def marked_article(self) -> int | None:
        """The aside around the page's article, if the page marks a single one that has text."""
        own = [self.articles[i] for i in sorted({article for _, aside, article, _ in self.blocks if article and aside == self.articles[article][1]})]
        for choice in ([x for x in own if x[0] == "main"], [x for x in own if not x[1]], own):
            if choice:
                return choice[0][1] if len(choice) == 1 else None
        return None

    def candidates(self) -> list[tuple[int, int, str]]:
        """Place, aside and text of all blocks but those known to lie in an aside."""
        around = self.marked_article()
        if around is None:
            beside = [False]
            for outer, by_tag in self.asides[1:]:
                beside.append(by_tag or beside[outer])
            return [(place, aside, text) for place, aside, _, text in self.blocks if not beside[aside]]
        real = {0}
        while around:
            real.add(around)
            around = self.asides[around][0]
        return [(place, 0, text) for place, aside, _, text in self.blocks if aside in real]


def _signed(value: int) -> int:
    """An unsigned 64-bit value as Spark holds it."""
    return value - (1 << 64) if value >> 63 else value


def _hash(texts: list[str]) -> int:
    return _signed(xxhash.xxh3_64_intdigest("\n".join(texts)))


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            out = []
            for row, host, html in batch.iloc[start:start + 500].itertuples(index=False, name=None):
                page = PageBlocks(html)
                blocks = page.candidates()
                # Of each place the texts together, so that a place with several blocks is compared as a whole.
                texts: dict[int, list[str]] = {}
                for place, _, text in blocks:
                    texts.setdefault(place, []).append(text)
                line = {place: i for i, place in enumerate(texts)}
                # Pages with the same text are copies, whatever the asides around it say.
                plain = [text for _, aside, text in blocks if not aside]
                if 2 * sum(map(len, plain)) < sum(len(x[2]) for x in blocks):
                    plain = [x[2] for x in blocks]
                out.append((row, host, _hash([str(x) for x in texts]), _hash(plain),
                            [{"place": _signed(p), "text": _hash(t)} for p, t in texts.items()],
                            [x[0] for x in page.asides] if any(x[1] for x in blocks) else [0],
                            [{"line": line[place], "aside": aside, "text": text} for place, aside, text in blocks]))
            yield pd.DataFrame(out, columns=["row", "host", "layout", "page", "places", "asides", "blocks"])


def content_blocks(line: np.ndarray, aside: np.ndarray, size: np.ndarray, asides: np.ndarray, template: np.ndarray | None) -> np.ndarray:
    """Which blocks are content: not of the template, nor in an aside with at most half of the other text."""
    varying = np.ones(len(line), bool) if template is None else ~np.isin(line, template)
    if len(asides) == 1:
        return varying
    held = np.bincount(aside, size * varying, len(asides))
    for i in range(len(asides) - 1, 0, -1):  # an aside comes after the one around it
        held[asides[i]] += held[i]
    beside = np.zeros(len(asides), bool)
    for i in range(1, len(asides)):
        beside[i] = beside[asides[i]] or 2 * held[i] <= held[0]
    return varying & ~beside[aside]


@F.pandas_udf(ArrayType(BooleanType()))
def _content(line: pd.Series, aside: pd.Series, size: pd.Series, asides: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([content_blocks(*x) for x in zip(line, aside, size, asides, template)], dtype=object)


def main_text(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_pages: int = 3) -> DataFrame:
    """The main text of every page: ``id_col, url_col, text``.

    Blocks keep their order and are joined by line feeds; white space within a block becomes one
    space. Text counts as template when it stands alone in its place and is the same on all pages
    of a host that have that place, at least ``least_pages``, while other text on these pages
    differs. Null pages, and those without main text, give an empty text. Pages without a host are
    treated as one host. Repeated rows and null ids stay; other columns are not read.
    """
    named = pages.select(F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("page"), url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    rows = named.select(F.to_json("page").alias("row"), "host", "html")
    parsed = materialize(rows.mapInPandas(_parse, "row string, host string, layout long, page long, places array<struct<place:long,text:long>>, "
                                                  "asides array<int>, blocks array<struct<line:int,aside:int,text:string>>"), "page-blocks")

    constant = (parsed.select("host", "page", F.explode("places").alias("x")).groupBy("host", "x.place")
                .agg(F.count("*").alias("pages"), F.min("x.text").alias("a"), F.max("x.text").alias("b"), F.min("page").alias("c"), F.max("page").alias("d"))
                .where((F.col("pages") >= least_pages) & (F.col("a") == F.col("b")) & (F.col("c") != F.col("d"))).select("host", "place"))
    layouts = parsed.groupBy("host", "layout").agg(F.first("places.place").alias("places"))
    template = materialize(layouts.select("host", "layout", F.posexplode("places").alias("line", "place")).join(constant, ["host", "place"])
                           .groupBy("host", "layout").agg(F.collect_set("line").alias("template")), "page-templates")
    kind = named.schema["page"].dataType.simpleString()
    content = _content("blocks.line", "blocks.aside", F.expr("transform(blocks, x -> length(x.text))"), "asides", "template")
    text = F.expr("array_join(transform(filter(blocks, (x, i) -> content[i]), x -> x.text), '\\n')")
    return (parsed.join(template, ["host", "layout"], "left").select("row", "blocks", content.alias("content"))
            .select(F.from_json("row", kind).alias("page"), text.alias("text"))
            .select(F.col("page.id").alias(id_col), F.col("page.url").alias(url_col), "text"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    return main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
