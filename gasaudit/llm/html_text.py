"""The main text of web pages, by removing what a site repeats on many pages.

Each page is read as a tree. Elements that never hold an article (scripts, menus,
footers, forms, adverts, comments and the like) fall away by name. The rest of a
site's template is found by counting: the digest of every element's subtree is
counted per host, and subtrees that recur inside many different parents on a large
part of the host's pages, or on very many of them, are deleted. A copied article has one parent however often it
is copied, so copies stay whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gasaudit.llm.tables import free_name, written
from gasaudit.llm.url_filters import url_host

#: Elements without article text.
NEVER_TEXT = frozenset(
    "head script style template noscript nav footer aside button select textarea input iframe object svg canvas "
    "audio video menu dialog".split()
)
#: Words in a class, id or role that mark menus, adverts, notices, sidebars and reader comments.
SIDE_PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|disqus|sidebar|side|widget|menu|nav\w*|"
    r"breadcrumbs?|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|pagination|"
    r"complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
#: Those that mark reader comments, which may be longer than the article.
COMMENT_PARTS = re.compile(r"(?:^|[\s_-])(?:comments?|respond|disqus)(?:$|[\s_-])", re.I)
#: Those that also name subjects; inside an article they only mark boxes made of links.
SUBJECT_PARTS = re.compile(r"(?:^|[\s_-])(?:related|search|side|social|share|menu|consent)(?:$|[\s_-])", re.I)
#: An element that holds so much of a page's text is not beside the article, whatever its class.
MOST_PART = 0.8
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th thead tbody tfoot caption "
    "blockquote pre figure figcaption header hr address details summary center fieldset".split()
)
WHOLE_PARTS = frozenset("html body main article".split())
RUNNING_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split())
#: What an opening tag ends, if it is still open.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
UNFINISHED = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")
#: The part of a page's text that marked elements must hold to count as its article.
LEAST_PART = 0.5
#: Parts of tables, lists and running text; short ones ("Yes", "History") recur by chance on a large site.
SMALL_PARTS = RUNNING_TEXT | frozenset("li dt dd tr td th".split())
SHORT_TEXT = 40
#: A subtree inside fewer different parents than this is no template, however small the host.
FEWEST_PARENTS = 3
#: On so many pages a subtree is a template, however large the host.
MANY_PAGES = 500
#: Hosts with more templates than this don't send them all along with each page, only those that the page has.
HOST_DIGESTS = 1000
#: Lists of templates with more digests than this are joined by a shuffle, not sent to every task.
BROADCAST_DIGESTS = 1_000_000
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    """An element with the numbers of its first block and of the block after its last."""

    tag: str
    first: int
    dropped: bool
    parent: int
    side: str | None = None
    last: int = 0
    links: int = 0
    digest: int = 0
    parts: list[int] = field(default_factory=list)


class Page(HTMLParser):
    """Blocks of text with the elements around them."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.elements: list[Element] = []
        self._open: list[int] = []
        self._text: list[str] = []
        self._in_link = False
        self._push("", False)
        self.feed(UNFINISHED.sub("", html or ""))
        self.close()
        self._end_block()
        while self._open:
            self._pop()
        if any(e.side is not None for e in self.elements):
            self._drop_sides()
        self._digest()

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self._text)).strip()
        self._text.clear()
        if text:
            self.elements[self._open[-1]].parts.append(-1 - len(self.blocks))
            self.blocks.append(text)

    def _push(self, tag: str, dropped: bool, side: str | None = None) -> None:
        parent = self._open[-1] if self._open else -1
        if self._open:
            self.elements[parent].parts.append(len(self.elements))
        self._open.append(len(self.elements))
        self.elements.append(Element(tag, len(self.blocks), dropped, parent, side))

    def _pop(self) -> None:
        element = self.elements[self._open.pop()]
        element.last = len(self.blocks)
        if self._open:
            self.elements[self._open[-1]].links += element.links

    def _drop_sides(self) -> None:
        """Drop what forms and telling classes mark, unless it holds the article."""
        elements = self.elements
        sizes = [0, *accumulate(map(len, self.blocks))]
        commented = [False] * len(self.blocks)
        for e in elements:
            if e.side and COMMENT_PARTS.search(e.side):
                commented[e.first : e.last] = [True] * (e.last - e.first)
        article_size = sum(len(b) for b, c in zip(self.blocks, commented) if not c)
        # An element's descendants follow it, up to the place in ``ends``.
        ends = list(range(1, len(elements) + 1))
        for i in range(len(elements) - 1, 0, -1):
            ends[elements[i].parent] = max(ends[elements[i].parent], ends[i])
        whole = [e.tag in ("article", "main") and not e.dropped and e.last > e.first and not commented[e.first] for e in elements]
        wholes, mains = [0, *accumulate(whole)], [0, *accumulate(w and e.tag == "main" for w, e in zip(whole, elements))]
        inside = [False] * len(elements)
        for i, e in enumerate(elements[1:], 1):
            in_article = inside[e.parent]
            inside[i] = in_article or e.tag in ("article", "main")
            e.dropped = e.dropped or elements[e.parent].dropped
            if e.side is None or e.dropped:
                continue
            size = sizes[e.last] - sizes[e.first]
            holds_article = mains[ends[i]] > mains[i] or (
                not COMMENT_PARTS.search(e.side) and size >= MOST_PART * article_size and wholes[ends[i]] - wholes[i] == wholes[-1]
            )
            # A section on related work or social policy is part of the article; a list of links isn't.
            subject = in_article and e.side and not SIDE_PARTS.search(SUBJECT_PARTS.sub(" x ", e.side)) and 2 * e.links < size
            e.dropped = not (holds_article or subject)
        live = [True] * len(self.blocks)
        for e in self.elements:
            if e.dropped:
                live[e.first : e.last] = [False] * (e.last - e.first)
        place = [0, *accumulate(live)]
        for e in self.elements:
            e.first, e.last = place[e.first], place[e.last]
            e.parts = [p if p >= 0 else -1 - place[-1 - p] for p in e.parts if p >= 0 or live[-1 - p]]
        self.blocks = [b for b, keep in zip(self.blocks, live) if keep]

    def _digest(self) -> None:
        """Digests of all subtrees, inner ones first; dropped text doesn't count."""
        for e in reversed(self.elements):
            state = xxhash.xxh64(e.tag)
            for part in e.parts:
                if part < 0:
                    state.update(self.blocks[-1 - part].encode("utf-8", "surrogatepass") + b"\n")
                else:
                    state.update(self.elements[part].digest.to_bytes(8, "big", signed=True))
            e.digest = state.intdigest() - (1 << 63)

    def _dropped(self) -> bool:
        return self.elements[self._open[-1]].dropped

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._in_link = True
        never = tag in NEVER_TEXT or (tag == "header" and not any(self.elements[i].tag in ("article", "main") for i in self._open))
        side = None
        # The class of a whole part tells of its surroundings ("right-sidebar", "no-comments"), not of its text.
        if not never and tag not in WHOLE_PARTS:
            telling = [v for k, v in attrs if k in ("class", "id", "role") and v and SIDE_PARTS.search(v)]
            side = " ".join(telling) if telling or tag == "form" else None
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        if tag not in BLOCKS and not never and side is None:
            return
        self._end_block()
        ends = ENDS.get(tag, {"p"} if tag in BLOCKS else set())
        while self.elements[self._open[-1]].tag in ends:
            self._pop()
        self._push(tag, never or self._dropped(), side)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if any(self.elements[i].tag == tag for i in self._open[1:]):
            self._end_block()
            while self.elements[self._open[-1]].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self._dropped():
            self._text.append(data)
            if self._in_link:
                self.elements[self._open[-1]].links += len(data)

    def subtrees(self) -> dict[int, tuple[int, bool]]:
        """Digest of every element that has text, with its parent's and whether it may recur by chance."""
        return {
            e.digest: (
                self.elements[e.parent].digest,
                e.tag in SMALL_PARTS and sum(map(len, self.blocks[e.first : e.last])) < SHORT_TEXT,
            )
            for e in self.elements[1:]
            if not e.dropped and e.last > e.first
        }

    def text(self, templates: set[int]) -> str:
        """The article's blocks without template subtrees.

        The article is what ``article`` elements hold, or else ``main``, if that is a good part of the
        page's text. Where it isn't (no such element, or only teasers are marked), it is the whole page.
        Inside a marked article, recurring boxes and lists go, but a recurring heading or
        paragraph is the author's and stays.
        """
        page = self._kept("", templates)
        enough = LEAST_PART * sum(map(len, page))
        for tag in ("article", "main"):
            blocks = self._kept(tag, templates)
            if blocks and sum(map(len, blocks)) >= enough:
                return "\n".join(blocks)
        return "\n".join(page)

    def _kept(self, tag: str, templates: set[int]) -> list[str]:
        """The blocks inside elements of this tag ("" is the page) and outside template subtrees."""
        keep = [False] * len(self.blocks)
        for e in self.elements:
            if e.tag == tag and not e.dropped:
                keep[e.first : e.last] = [True] * (e.last - e.first)
        own = WHOLE_PARTS | RUNNING_TEXT if tag else WHOLE_PARTS
        for e in self.elements[1:]:
            if e.digest in templates and e.tag not in own:
                keep[e.first : e.last] = [False] * (e.last - e.first)
        return [b for b, k in zip(self.blocks, keep) if k]


def site_templates(pages: DataFrame, url: str, html: str, least_parents: int, least_share: float) -> DataFrame:
    """(``host``, ``digest``) of the subtrees that ``extract_text`` counts as template."""

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (host, digest, parent, chance)
                for host, value in zip(batch["host"], batch["html"])
                for digest, (parent, chance) in [(0, (0, False)), *Page(value).subtrees().items()]
            ]
            yield pd.DataFrame(rows, columns=["host", "digest", "parent", "chance"])

    found = (
        pages.select(url_host(F.coalesce(url, F.lit(""))).alias("host"), F.col(html).alias("html"))
        .mapInPandas(subtrees, "host string, digest long, parent long, chance boolean")
        .groupBy("host", "digest", "parent", "chance")
        .agg(F.count("*").alias("pages"))
        .groupBy("host", "digest", "chance")
        .agg(F.count("*").alias("parents"), F.sum("pages").alias("pages"))
        .filter((F.col("digest") == 0) | (F.col("parents") >= min(least_parents, FEWEST_PARENTS)))
    )
    found = written(found)
    totals = found.filter("digest = 0").select("host", F.col("pages").alias("total"))  # one row of digest 0 for each page
    parents = F.least(F.lit(least_parents), F.greatest(F.lit(FEWEST_PARENTS), F.col("total") / 2))
    many = ~F.col("chance") & (F.col("pages") >= MANY_PAGES)
    return (
        found.filter("digest != 0")
        .join(totals, "host")
        .filter((F.col("parents") >= parents) & ((F.col("pages") >= least_share * F.col("total")) | many))
        .select("host", "digest")
    )


def page_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """(``host``, ``page``, ``digests``): the templates on each of ``pages`` (``host``, ``page``, ``html``)."""

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (host, page, digest)
                for host, page, value in zip(batch["host"], batch["page"], batch["html"])
                for digest in Page(value).subtrees()
            ]
            yield pd.DataFrame(rows, columns=["host", "page", "digest"])

    # Written first, so that Spark can split a frequent template's share of the join.
    found = written(pages.mapInPandas(subtrees, "host string, page long, digest long"))
    return found.join(templates, ["host", "digest"]).groupBy("host", "page").agg(F.collect_set("digest").alias("digests"))


def extract_text(
    pages: DataFrame, url: str = "url", html: str = "html", least_parents: int = 20, least_share: float = 0.2
) -> DataFrame:
    """``pages`` with ``main_text``: the article without menus, notices, adverts, comments and markup.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by line breaks in page order. Null and empty pages, and pages without an article,
    have empty text. A host's subtree counts as template when it has text, stands in ``least_parents`` different
    parents and on ``least_share`` of the pages. On a host with few pages, half as many parents as pages are
    enough, but at least three: on one or two pages nothing tells a template from a text. On a large host,
    ``MANY_PAGES`` pages are enough, save for short cells, list items and paragraphs.
    Pages whose url is null share one host. Rows stay as they are, repeated ones too.
    """
    names = ("main_text", "page_host", "page_key", "template_host", "host_digests", "long_host", "long_key", "own_digests")
    out, host, key, list_host, digests, own_host, own_key, own_digests = (free_name(pages, c) for c in names)
    templates = written(site_templates(pages, url, html, least_parents, least_share))
    few = templates.count() <= BROADCAST_DIGESTS
    long = written(templates.groupBy("host").count().filter(F.col("count") > HOST_DIGESTS).select("host"))
    lists = templates.join(long, "host", "left_anti").groupBy("host").agg(F.collect_list("digest").alias(digests))
    lists = written(lists.withColumnRenamed("host", list_host))
    keyed = pages.withColumn(host, url_host(F.coalesce(url, F.lit("")))).withColumn(key, F.xxhash64(html))
    # Few templates are broadcast; then the pages stay where they are.
    joined = keyed.join(F.broadcast(lists) if few else lists, F.col(host) == F.col(list_host), "left")
    if long.head(1):
        asked = keyed.select(F.col(host).alias("host"), F.col(key).alias("page"), F.col(html).alias("html"))
        own = page_templates(asked.join(long, "host", "left_semi"), F.broadcast(templates) if few else templates)
        own = written(own.toDF(own_host, own_key, own_digests))
        joined = joined.join(own, (F.col(host) == F.col(own_host)) & (F.col(key) == F.col(own_key)), "left")
        found = F.coalesce(digests, own_digests)
    else:
        found = F.col(digests)

    @F.pandas_udf("string")
    def main_text(values: pd.Series, digests: pd.Series) -> pd.Series:
        return pd.Series([Page(v).text(set() if d is None else set(d)) for v, d in zip(values, digests)], dtype=object)

    return joined.select(*[keyed[c] for c in pages.columns], main_text(keyed[html], found).alias(out))
