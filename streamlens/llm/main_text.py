"""Main text of web pages, with the noise of a site found by a tree of its pages' sections."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamlens.llm.storage import Scratch
from streamlens.sources.tables import read_table

# Sections on fewer pages than this tell nothing about a site's template.
LEAST_PAGES = 10
# What more than this share of a section's pages show there is repeated.
REPEATED = 1 / 3
# Repeated contents are removed from sections in which fewer pages than this share have contents of their own.
LEAST_IMPORTANCE = 0.5

# Elements that never hold a page's article.
NOISE = set("head title script style noscript template nav footer aside button select textarea menu dialog iframe object svg math canvas".split())
# Words in an element's class, id or role that say the same, if nothing else is said with them but where and how it stands.
NOISE_WORDS = set("""ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice alert popup modal overlay
    newsletter subscribe signup menu nav navbar navigation breadcrumb breadcrumbs sidebar widget header footer masthead contentinfo complementary
    search comment comments disqus replies share sharing social related recommended pagination""".split())
NEUTRAL_WORDS = set("""area bar block box button buttons container content footer form group header icons inner item items left link links list main
    outer page panel posts primary right secondary section site top bottom wrap wrapper""".split())
ARTICLE = {"article", "main"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# The end of a path below its section: headings, paragraphs, tables and plain lists are parts of the text around them.
FLOW = re.compile(r"(?:(?:^|>)(?:(?:p|h[1-6]|hgroup|li|dt|dd|table|caption|thead|tbody|tfoot|tr|td|th|blockquote|pre|figure|figcaption|details|summary)(?:\.[^>]*)?|ul|ol|dl))+$")
# Elements that a following sibling of the given kinds ends without an end tag.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Page(HTMLParser):
    """Collects the text blocks of a page with the path of elements that each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Open block elements: name, label in the path, whether noise, and the doubtful elements around it.
        self.open: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
        self.found: list[tuple[str, str, tuple[int, ...]]] = []
        # Doubtful elements by number, those that turn out to hold the page's article or heading, and what has been seen of these.
        self.doubtful = 0
        self.wrappers: set[int] = set()
        self.seen: set[str] = set()
        self.text: list[str] = []

    def handle_starttag(self, name, attributes):
        if name in INLINE:
            if name == "br":
                self.text.append(" ")
            return
        self.end_block()
        if name in VOID:
            return
        if self.open[-1][0] == "p" or name in ENDED_BY.get(self.open[-1][0], ()):
            self.close_last()
        _, _, noise, doubts = self.open[-1]
        names = [name_words(v) for k, v in attributes if k in ("class", "id", "role") for v in (v or "").split()]
        inside = any(o[0] in ARTICLE for o in self.open)
        noise = noise or name in NOISE or name == "header" and not inside or any(k == "hidden" for k, _ in attributes)
        # The first article or heading makes all that is around it a part of the page's layout.
        kind = "article" if name in ARTICLE else name
        if kind in ("article", "h1") and not noise and kind not in self.seen:
            self.seen.add(kind)
            self.wrappers.update(doubts)
        told = NOISE_WORDS - {"header"} if inside else NOISE_WORDS
        if name == "form" or name not in ("html", "body", *ARTICLE) and any(said & told and said <= NOISE_WORDS | NEUTRAL_WORDS for said in names):
            self.doubtful += 1
            doubts = (*doubts, self.doubtful)
        self.open.append((name, ".".join([name, *sorted(set().union(*names))]), noise, doubts))

    def handle_endtag(self, name):
        if name in INLINE:
            return
        self.end_block()
        if any(o[0] == name for o in self.open[1:]):
            while self.close_last() != name:
                pass

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.text.append(data)

    def path(self) -> str:
        return ">".join(o[1] for o in self.open[1:])

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.found.append((self.path(), text, self.open[-1][3]))

    @property
    def blocks(self) -> list[tuple[str, str]]:
        """Path and text of every block that stands in no element which its name gives away as noise."""
        return [(path, text) for path, text, doubts in self.found if self.wrappers.issuperset(doubts)]

    def close_last(self) -> str:
        return self.open.pop()[0]


def name_words(name: str) -> set[str]:
    """The words of a name such as ``cookie-notice`` or ``cookieNotice``."""
    return set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))


def read_page(html: str) -> Page:
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    return page


def marked(path: str) -> bool:
    """Whether the page itself marks what stands there as its article."""
    return any(step.split(".")[0] in ARTICLE for step in path.split(">"))


def sections(page: Page) -> dict[str, int]:
    """The sections of a page outside its marked article, each with a number for its elements and their texts."""
    held: dict[str, list[str]] = {}
    for path, text in page.blocks:
        if not marked(path):
            section = FLOW.sub("", path)
            held.setdefault(section, [section]).append(" ".join(step.split(".")[0] for step in path[len(section):].split(">")) + "\t" + text)
    return {section: int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for section, parts in held.items()}


def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each section of each page."""
    for batch in batches:
        rows = []
        for host, number, html in zip(*(batch[c].to_pylist() for c in ("host", "page", "html"))):
            rows += [(host, number, section, value) for section, value in sections(read_page(html or "")).items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                                         ["host", "page", "section", "value"])


def repeated_contents(pages: DataFrame) -> DataFrame:
    """``host`` and ``noise``, the contents of sections that are its template; only hosts that have any.

    The pages of a host form one tree, in which equal pages count once. Contents
    are repeated if a large share of the section's pages show them, arranged
    alike. They go if most pages have nothing else in the section, on their host
    and, as far as other sites have such a section, over all sites too. These
    are shares of pages, so they do not depend on how large a host is, and what
    few pages share, such as a copied article, never goes.
    """
    found = Scratch(pages, "page-sections").store(
        pages.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(nodes, "host string, page long, section string, value long")
        .distinct().groupBy("host", "section", "value").count())
    sizes = found.groupBy("host", "section").agg(F.sum("count").alias("n")).where(F.col("n") >= LEAST_PAGES)
    repeated = (found.where(F.col("count") > LEAST_PAGES * REPEATED).join(sizes, ["host", "section"]).where(F.col("count") > F.col("n") * REPEATED)
                .groupBy("host", "section").agg(F.sum("count").alias("repeated"), F.collect_list("value").alias("values")))
    judged = sizes.join(repeated, ["host", "section"], "left")
    over_all = judged.groupBy("section").agg((1 - F.sum(F.coalesce("repeated", F.lit(0))) / F.sum("n")).alias("all"))
    return (judged.where("values IS NOT NULL").join(over_all, "section").where(F.greatest(1 - F.col("repeated") / F.col("n"), "all") < LEAST_IMPORTANCE)
            .groupBy("host").agg(F.flatten(F.collect_list("values")).alias("noise")))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace each page's html by ``text``, its main text, one line for each block.

    Menus, page headers and footers, side bars, notices, adverts, forms, scripts
    and readers' comments go by the names of their elements, unless they hold the
    page's article or first heading or say something else too; further sections go
    where the site's tree shows them to be template, except inside an element
    that the page marks as its article. Character references are decoded and
    white space within a block, line breaks too, is one space. A null page gives
    an empty text; pages without url share one tree. Broken markup is read as
    far as it goes. An input column named ``text`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, "text")]
    host = F.lower(F.coalesce(F.regexp_extract(F.col(f"`{url_col}`"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    source = pages.select(F.struct(*[f"`{c}`" for c in kept]).alias("row"), F.col(f"`{html_col}`").alias("html"), host.alias("host"))
    source = source.join(Scratch(pages, "page-noise").store(repeated_contents(source)), "host", "left").select("row", "html", "noise")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, noise in zip(batch["html"].to_pylist(), batch["noise"].to_pylist()):
                page = read_page(html or "")
                gone = {section for section, value in sections(page).items() if value in noise} if noise else ()
                texts.append("\n".join(text for path, text in page.blocks if marked(path) or FLOW.sub("", path) not in gone))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    return source.mapInArrow(write, StructType([source.schema["row"], StructField("text", StringType())])).select("row.*", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
