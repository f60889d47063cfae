"""Main text of web pages, less what their site repeats from page to page."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set
from typing import NamedTuple

import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import DataFrame

from ridelake.llm.common import saved

#: A subtree belongs to a site's template if so many of its distinct pages have it.
MIN_PAGES = 5
#: Up to so many subtrees of templates are sent to every task; more are joined to their pages.
MOST_SENT = 200_000

WS = r"\t\n\f\r "
#: A tag as the HTML standard reads it.  Quantifiers never give back, so no text is read twice.
TAG = re.compile(
    rf"""<(?P<end>/?)(?P<tag>[a-zA-Z][^{WS}/>]*+)"""
    rf"""(?P<attributes>(?:[{WS}/]++|[^{WS}/>][^{WS}/>=]*+(?:[{WS}]*+=[{WS}]*+(?:"[^"]*+"|'[^']*+'|[^{WS}"'>][^{WS}>]*+))?+)*+)>?"""
)
ATTRIBUTE = re.compile(
    rf"""([^{WS}/>][^{WS}/>=]*+)(?:[{WS}]*+=[{WS}]*+(?:"([^"]*+)"|'([^']*+)'|([^{WS}"'>][^{WS}>]*+)))?+"""
)
#: Elements whose content is no text of the page.  They don't part the text around them.
SKIPPED = frozenset(
    "script style title textarea iframe xmp noembed noframes noscript template svg select button canvas object audio video".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr link meta source input".split()
)
#: Elements that often lack an end tag, and the start tags that end them.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "option": {"option"}}
ENDED_BY["th"] = ENDED_BY["td"]
VOID = frozenset("hr br area base col embed param track".split())
PROSE = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th pre blockquote figure figcaption article main".split()
)
OTHER_PARTS = frozenset("nav aside menu dialog footer".split())
#: What a form around a whole page holds, as some servers write it.
PAGE_PARTS = frozenset("article main h1 nav header footer".split())
#: Elements that may be another part of the page by name; headings, paragraphs and list items never are.
CONTAINERS = frozenset("div section ul ol dl table header article figure center fieldset".split())
#: Words that name such parts in whatever company ("main-nav"), and names that do only alone.
OTHER_WORDS = frozenset(
    "ads advert adverts advertisement breadcrumb breadcrumbs consent cookie cookies disqus footer menu nav navbar "
    "navigation newsletter popup sidebar sponsored subscribe toolbar complementary contentinfo ad".split()
)
OTHER_NAMES = frozenset(
    "adv advertising banner comment comments comment-list comments-area modal notice notices promo related "
    "related-articles related-posts replies reply respond search share share-buttons sharing social social-links "
    "social-share sponsor widget".split()
)
#: Those that mark other parts even inside an article, whose sections are often named for their headings.
WORDS_IN_ARTICLE = frozenset("ad ads advert adverts advertisement disqus newsletter sidebar sponsored".split())
NAMES_IN_ARTICLE = frozenset(
    "breadcrumbs comment comments comment-list comments-area disqus_thread related-articles related-posts "
    "share-buttons social-links social-share".split()
)
#: Articles are the main text if they hold so much of a page's text; else they are teasers in it.
ARTICLE_SHARE = 0.25
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
PRIME, BASE = (1 << 61) - 1, 1_000_003


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a part of the page beside its main text."""
    if tag in OTHER_PARTS or (tag == "header" and not in_article):
        return True
    if tag not in CONTAINERS or not attributes:
        return False
    names: dict[str, list[str]] = {"class": [], "id": [], "role": []}
    for name, *values in ATTRIBUTE.findall(attributes):
        if name.lower() in names:
            names[name.lower()] += "".join(values).lower().split()
    every = {*names["class"], *names["id"], *names["role"]}
    if in_article:
        return not NAMES_IN_ARTICLE.isdisjoint(every) or _has_word(names["class"], WORDS_IN_ARTICLE)
    return not OTHER_NAMES.isdisjoint(every) or _has_word(every, OTHER_WORDS)


def _has_word(names: Iterable[str], words: Set[str]) -> bool:
    return any(not words.isdisjoint(re.split("[_-]+", name)) for name in names)


class Element(NamedTuple):
    """An open element, and what had been read when it began."""

    tag: str
    other: bool
    blocks: int
    events: int
    state: int
    articles: int
    page_parts: int
    links: int


class Page:
    """Text blocks of a page, and its subtrees that a template may hold: any without an article.

    ``subtrees`` has their hashes, and whether they hold text that isn't left out anyway.
    """

    def __init__(self, source: str | None, template: Set[int] = frozenset()):
        self.template = template
        self.blocks: list[tuple[str, bool]] = []
        self.subtrees: dict[int, bool] = {}
        self.piece: list[str] = []
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()  # of open elements
        self.others = self.articles = self.events = self.state = 0
        self.articles_begun = self.page_parts = self.links = 0
        self._read(source or "")

    def _event(self, what: str) -> None:
        self.state = (self.state * BASE + xxhash.xxh64_intdigest(what.encode("utf-8", "replace"))) % PRIME
        self.events += 1

    def _break(self) -> None:
        if self.piece:
            text = " ".join(html.unescape("".join(self.piece)).split())
            if text and not self.others:
                self.blocks.append((text, self.articles > 0))
            self.piece = []

    def _start(self, tag: str, attributes: str) -> None:
        top = self.open[-1].tag if self.open else ""
        if top == "p" or tag in ENDED_BY.get(top, ()):
            self._end()
        other = _is_other(tag, attributes, self.articles > 0)
        self.open.append(
            Element(tag, other, len(self.blocks), self.events, self.state, self.articles_begun, self.page_parts, self.links)
        )
        self.tags[tag] += 1
        self.others += other
        self.articles += tag in ("article", "main")
        self.articles_begun += tag in ("article", "main")
        self.page_parts += tag in PAGE_PARTS
        self._event("<" + tag)

    def _end(self) -> None:
        """End the innermost open element."""
        began = self.open.pop()
        self.tags[began.tag] -= 1
        self.others -= began.other
        self.articles -= began.tag in ("article", "main")
        if began.tag == "form" and began.page_parts == self.page_parts:
            del self.blocks[began.blocks :]
        if began.articles == self.articles_begun and self._may_repeat(began):
            subtree = (self.state - began.state * pow(BASE, self.events - began.events, PRIME)) % PRIME
            self.subtrees[subtree] = self.subtrees.get(subtree, False) or len(self.blocks) > began.blocks
            if subtree in self.template:
                del self.blocks[began.blocks :]

    def _may_repeat(self, began: Element) -> bool:
        """Whether an element is part of the template if many pages have it.

        Lines that pages share, such as the headings of recipes, are their own text, unless they
        link elsewhere from outside an article.
        """
        links = self.links > began.links
        if began.tag in PROSE:
            return links and not self.articles
        return links or not self.articles or len(self.blocks) > began.blocks + 1

    def _read(self, source: str) -> None:
        at, unended = 0, set()
        while (start := source.find("<", at)) >= 0:
            found = TAG.match(source, start)
            if found is None:
                # "<!" and "<?" begin comments; any other sign is text.
                if source.startswith(("<!", "<?", "</"), start):
                    self._text(source[at:start])
                    at = self._comment_end(source, start)
                else:
                    self._text(source[at : start + 1])
                    at = start + 1
                continue
            self._text(source[at:start])
            at, tag = found.end(), found["tag"].lower()
            if tag not in SKIPPED:
                self._tag(tag, found["end"], found["attributes"])
            elif not found["end"] and not found["attributes"].endswith("/") and tag not in unended:
                ended = re.compile(f"</{tag}[{WS}/>]", re.IGNORECASE).search(source, at)
                if ended:
                    at = source.find(">", ended.end() - 1) + 1 or len(source)
                else:
                    unended.add(tag)
        self._text(source[at:])
        self._break()
        while self.open:
            self._end()

    @staticmethod
    def _comment_end(source: str, start: int) -> int:
        """Where a comment or declaration ends; an open comment takes the rest of the page."""
        if not source.startswith("<!--", start):
            return source.find(">", start) + 1 or len(source)
        if source.startswith((">", "->"), start + 4):
            return source.index(">", start) + 1
        return source.find("-->", start + 4) + 3 if source.find("-->", start + 4) >= 0 else len(source)

    def _tag(self, tag: str, end: str, attributes: str) -> None:
        if tag == "br":
            self.piece.append(" ")
        elif tag in INLINE:
            self.links += tag == "a" and not end
        elif tag in VOID:
            self._break()
        elif not end:
            self._break()
            self._start(tag, attributes)
        elif self.tags[tag]:
            self._break()
            while self.open[-1].tag != tag:
                self._end()
            self._end()
        else:
            self._break()

    def _text(self, text: str) -> None:
        if text:
            self.piece.append(text)
            self._event(text)

    def text(self) -> str:
        """Blocks of the article, or of the whole page if it marks none but teasers."""
        inside = [text for text, article in self.blocks if article]
        if sum(map(len, inside)) < ARTICLE_SHARE * sum(len(text) for text, _ in self.blocks):
            inside = []
        return "\n\n".join(inside or [text for text, _ in self.blocks])

    def text_hash(self) -> int:
        """The same for all copies of a page, whatever menus and adverts surround their text."""
        return xxhash.xxh64_intdigest(self.text().encode("utf-8", "replace")) % PRIME


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = MIN_PAGES,
    most_sent: int = MOST_SENT,
) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, its blocks parted by empty lines.

    Element subtrees are hashed and counted per host; those on at least ``min_pages`` distinct
    pages of a host are its template and go, however many pages it has.  So do menus, headers,
    footers, sidebars, notices, adverts, forms and reader comments that only one page has,
    known by their elements, and containers by their classes and roles.  Paragraphs, headings,
    lists and tables of an article always stay, however many pages share them; so do lines
    without links that stand among a page's other text where it marks no article.

    Null pages give an empty text.  Pages with a null or odd url share the host "".
    Pages of equal text count once, so a page's own text stays however often it is stored.
    Pages stay where they are while templates have at most ``most_sent`` subtrees with text;
    beyond that each page is joined with those of its own, so no task holds a whole template.
    """
    pages = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.col(html_col).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), HOST, 1)).alias("host"),
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, subtrees = [], []
            for source in batch.column("html").to_pylist():
                page = Page(source)
                texts.append(page.text_hash())
                subtrees.append(list(page.subtrees.items()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("host"),
                    batch.column("copy"),
                    pa.array(texts, pa.int64()),
                    pa.array(subtrees, pa.map_(pa.int64(), pa.bool_())),
                ],
                ["host", "copy", "text", "subtrees"],
            )

    keyed = pages.select("host", "html", F.xxhash64("host", "html").alias("copy"))
    parts = keyed.mapInArrow(read, "host string, copy long, text long, subtrees map<long,boolean>").select(
        "host", "copy", "text", F.explode("subtrees").alias("subtree", "shows")
    )
    templates = saved(
        parts.groupBy("host", "subtree")
        .agg(F.count_distinct("text").alias("pages"), F.max("shows").alias("shows"))
        .where((F.col("pages") >= min_pages) & F.col("shows"))
        .select("host", "subtree")
    )
    sent: dict[str, set[int]] = {}
    if templates.count() <= most_sent:
        for host, subtree in templates.collect():
            sent.setdefault(host, set()).add(subtree)
        pages = pages.withColumn("template", F.lit(None).cast("array<bigint>"))
    else:
        own = (
            parts.where("shows").select("host", "copy", "subtree").distinct()
            .join(templates, ["host", "subtree"])
            .groupBy("copy").agg(F.collect_list("subtree").alias("template"))
        )
        pages = pages.withColumn("copy", F.xxhash64("host", "html")).join(own, "copy", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("host", "html", "template"))
            texts = [Page(source, sent.get(host) or set(own or ())).text() for host, source, own in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "host", "html", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string"
    )
