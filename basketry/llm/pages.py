"""Main text of web pages, found by the containers that a host's pages agree on.

Pages of one host share templates, so the place of the article is the same on
most of them.  Every page scores its own containers by the text they hold,
takes the best one with the headline and introduction around it, and votes for
that place's path of tags and classes, with digits generalised.
The votes are counted per host, and each page is then read again along the
winning path that holds most of its text.  A page on which none of them exists
uses its own best.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.texts import map_texts, stored

# Comments, elements whose content is not markup, tags, and declarations.  Outside quotes a tag holds no
# further "<", so a stray one is given up at the next, and reading takes time in proportion to the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|iframe|xmp)\b[^<>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<attributes>(?>[^=<>]+|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|<[!?/][^<>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no article text.
SKIPPED = set("aside button dialog footer form head menu nav object select svg template canvas audio video".split())
# Words in the names (classes, ids and roles) of page furniture, adverts, notices and reader comments.
FURNITURE = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup"
    " promo promoted promotion recommended related replies respond search share sharing sidebar social sponsor"
    " sponsored subscribe subscription toolbar widget".split()
)
# Words that may join those: "comment-list" names furniture, but "has-sidebar" only tells what a page has.
PLAIN_WORDS = set(
    "area bar block bottom box button buttons container form global group icons inner item items js left link links list"
    " main outer page panel post posts primary right secondary section signup site slot text title top unit wp wrap"
    " wrapper".split()
)
# Reader comments are often longer than the article.
COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
# Words that mark the element around an article.
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# A new start tag ends an open element of these kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
# Elements that can be the place of the article.
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
# A path wins if it has more than this share of its host's votes, so a host has nine at most.
LEAST_SHARE = 0.1
# Text directly in the body belongs to the article if it makes up this share of it.
BODY_SHARE = 0.2


@dataclass(slots=True)
class Element:
    """An open element: its tag, its path's digest, the innermost container around it and whether its text is skipped.

    ``fence`` is the innermost element around it that is skipped for its
    name, -1 outside any; ``hidden`` text is skipped whatever its length.
    """

    tag: str
    path: str = ""
    container: int = 0
    skipped: bool = False
    in_article: bool = False
    fence: int = -1
    hidden: bool = False


@dataclass
class Tree:
    """Numbered elements, each with the one around it (-1 for none) and an amount of text."""

    around: list[int] = field(default_factory=list)
    amount: list[int] = field(default_factory=list)

    def add(self, around: int) -> int:
        self.around.append(around)
        self.amount.append(0)
        return len(self.around) - 1

    def totals(self) -> list[int]:
        """The amounts with those of all elements inside."""
        total = self.amount.copy()
        for inner in range(len(total) - 1, 0, -1):  # elements are numbered from the outside in
            if self.around[inner] >= 0:
                total[self.around[inner]] += total[inner]
        return total


@dataclass
class Page:
    """A page's text blocks with their containers, and the tag, path and score of each container.

    ``containers`` has the length of the unlinked text directly in each, and
    ``marked`` tells whether it is marked as an article or stands in one.
    ``unlinked`` is the length of the text outside links, ``article`` of that
    read inside an article, and ``fences`` of that in each skipped element;
    these start at ``fence_places``.
    """

    blocks: list[tuple[str, int]] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    paths: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    marked: list[bool] = field(default_factory=list)
    containers: Tree = field(default_factory=Tree)
    fences: Tree = field(default_factory=Tree)
    fence_places: list[int] = field(default_factory=list)
    unlinked: int = 0
    article: int = 0

    def open_container(self, tag: str, path: str, marked: bool, around: int) -> int:
        self.tags.append(tag)
        self.paths.append(path)
        self.scores.append(0.0)
        self.marked.append(marked)
        return self.containers.add(around)

    def misnamed(self) -> frozenset[int]:
        """The skipped elements that hold most of the page's text, unless an article of some length stands outside."""
        held = zip(self.fence_places, self.fences.totals(), strict=True)
        return frozenset(at for at, n in held if 2 * n > self.unlinked and n > 10 * self.article)

    def best(self) -> str | None:
        """The path of the container with the highest score, the outer one of equals, or of one around it.

        Inside an article that is the outermost one with more text, up to the
        article element; elsewhere the nearest one with more text.  The body
        itself counts only if a good part of the text stands directly in it.
        """
        if max(self.scores) <= 0:
            return None
        best = reached = self.scores.index(max(self.scores))
        in_article, held = self.marked[best], self.containers.totals()
        while (outer := self.containers.around[reached]) >= 0:
            if self.tags[reached] == "article" or in_article > self.marked[outer]:
                break
            if self.tags[outer] in ("", "body") and self.containers.amount[outer] < BODY_SHARE * held[outer]:
                break
            reached = outer
            if held[outer] > held[best]:
                best = outer
                if not in_article:
                    break
        return self.paths[best]

    def text(self, paths: Sequence[str]) -> str:
        """The blocks inside the containers of one path: the one of ``paths`` that holds most text here, or the page's best."""
        held = Counter[str]()
        for path, amount in zip(self.paths, self.containers.totals(), strict=True):
            held[path] += amount
        known = max((p for p in paths if held[p]), key=held.__getitem__, default=None)
        for path in (known, self.best()) if known else (self.best(),):
            inside: list[bool] = []
            for own, around in zip(self.paths, self.containers.around, strict=True):
                inside.append(own == path or (around >= 0 and inside[around]))
            if found := [text for text, container in self.blocks if inside[container]]:
                return " ".join(found)
        return ""


@lru_cache(maxsize=1 << 14)
def _kind(tag: str, attributes: str) -> tuple[str, bool, bool, bool, bool]:
    """An element's name in paths, and whether it is furniture, a header, holds an article, or is always hidden."""
    names = [(n.lower(), a or b or c) for n, a, b, c in _ATTRIBUTE.findall(attributes)]
    parts = [{w for w in re.split(r"[^a-z]+", name) if w} for _, value in names for name in value.lower().split()]
    words = {w for name in parts for w in name}
    marks = {w for name in parts if name <= FURNITURE | PLAIN_WORDS | {"header"} for w in name}
    classes = [re.sub(r"\d+", "#", c) for name, value in names if name == "class" for c in sorted(value.split())]
    whole_page = tag in ("html", "body", "main", "article")
    return (
        ".".join([tag, *classes]),
        not whole_page and (tag in SKIPPED or bool(marks & FURNITURE)),
        not whole_page and (tag == "header" or "header" in marks),
        tag in ("article", "main") or bool(words & ARTICLE_WORDS and not whole_page),
        # Some sites put a form around the whole page.
        not whole_page and (tag in SKIPPED - {"form"} or bool(marks & COMMENTS)),
    )


def _element(tag: str, attributes: str, parent: Element, page: Page, at: int, misnamed: frozenset[int]) -> Element:
    name, furniture, header, holds_article, hidden = _kind(tag, attributes)
    # A header inside the article holds its headline; any other is the page's.
    fenced = (furniture or (header and not parent.in_article)) and at not in misnamed
    path = hashlib.blake2b(f"{parent.path}/{name}".encode(), digest_size=8).hexdigest()
    made = Element(tag, path, parent.container, parent.skipped or fenced, parent.in_article or holds_article, parent.fence, parent.hidden or hidden)
    if fenced:
        made.fence = page.fences.add(parent.fence)
        page.fence_places.append(at)
    if tag in CONTAINERS and not made.skipped:
        made.container = page.open_container(tag, path, made.in_article, parent.container)
    return made


def read_page(source: str) -> Page:
    """Cut a page into blocks of visible text, outside menus, forms, adverts and the like."""
    page = _read(source, frozenset())
    misnamed = page.misnamed()
    return _read(source, misnamed) if misnamed else page


def _read(source: str, misnamed: frozenset[int]) -> Page:
    """Read a page, taking the elements that start at ``misnamed`` places for text in spite of their names."""
    page = Page()
    page.open_container("", "", False, -1)
    open_elements, open_tags, pieces, linked, end = [Element("")], Counter[str](), [], 0, 0

    def close_block() -> None:
        nonlocal linked
        if text := " ".join("".join(pieces).split()):
            container = open_elements[-1].container
            page.blocks.append((text, container))
            # Half a block's worth goes to the next container out, so that an article in several parts beats each.
            worth = max(0, len(text) - 2 * linked)
            page.scores[container] += worth
            page.containers.amount[container] += worth
            if (outer := page.containers.around[container]) >= 0:
                page.scores[outer] += worth / 2
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        around = open_elements[-1]
        if not text or around.hidden:
            return
        in_link = any(e.tag == "a" for e in open_elements[-3:])
        if not around.skipped:
            pieces.append(html.unescape(text))
            linked += len(text) * in_link
        if not in_link:
            length = len(text.strip())
            page.unlinked += length
            page.article += length * (around.in_article and not around.skipped)
            if around.fence >= 0:
                page.fences.amount[around.fence] += length

    def open_element(element: Element) -> None:
        open_elements.append(element)
        open_tags[element.tag] += 1

    def close_element() -> str:
        tag = open_elements.pop().tag
        open_tags[tag] -= 1
        return tag

    for markup in _MARKUP.finditer(source):
        add(source[end : markup.start()])
        end = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append("\n")
        elif tag in INLINE:
            if markup["end"]:
                if open_elements[-1].tag == tag:
                    close_element()
            elif tag not in VOID and not markup["attributes"].endswith("/"):
                parent, attributes = open_elements[-1], markup["attributes"]
                marked = _ATTRIBUTE.search(attributes) if attributes else None
                furniture = bool(marked and _kind(tag, attributes)[1])
                skipped, hidden = parent.skipped or furniture, parent.hidden or furniture
                open_element(Element(tag, parent.path, parent.container, skipped, parent.in_article, parent.fence, hidden))
        else:
            close_block()
            while open_elements[-1].tag in INLINE:  # inline elements left open end with their block
                close_element()
            if markup["end"]:
                while open_tags[tag] and close_element() != tag:
                    pass
            elif tag not in VOID:
                if open_elements[-1].tag == "p" or open_elements[-1].tag in CLOSES.get(tag, ()):
                    close_element()
                attributes = markup["attributes"] or ""
                open_element(_element(tag, attributes, open_elements[-1], page, markup.start(), misnamed))
    add(source[end:])
    close_block()
    return page


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, NULL if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def host_paths(pages: DataFrame) -> DataFrame:
    """Per host, the paths with more than ``LEAST_SHARE`` of its pages' votes, most votes first."""

    def start():
        return lambda sources: [pa.array([read_page(s).best() for s in sources.to_pylist()], pa.string())]

    sources = pages.select(host_of(F.col("url")).alias("host"), F.col("html").alias("text"))
    votes = (
        map_texts(sources.where("host IS NOT NULL AND text IS NOT NULL"), "path string", start)
        .where("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    share = F.col("votes") / F.sum("votes").over(Window.partitionBy("host"))
    winners = votes.withColumn("share", share).where(F.col("share") > LEAST_SHARE)
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return winners.groupBy("host").agg(ranked["path"].alias("paths"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page, its blocks joined by single spaces.

    ``pages`` has page_id, url and html.  A NULL or empty page, or one without
    text outside its furniture, has an empty text.  Pages without a host use
    their own best container.  Repeated rows stay repeated.  Pages are read whole,
    in time and memory that grow with their length, also if they are malformed
    or deeply nested.
    """
    winners = stored(host_paths(pages), "host_paths")
    sources = pages.select(
        "page_id", "url", host_of(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("text")
    )

    def start():
        def work(texts: pa.Array, paths: pa.Array):
            rows = zip(texts.to_pylist(), paths.to_pylist(), strict=True)
            return [pa.array([read_page(source).text(known or ()) for source, known in rows], pa.string())]

        return work

    return map_texts(
        sources.join(winners, "host", "left").select("page_id", "url", "text", "paths"), "main string", start, also=("paths",)
    ).withColumnRenamed("main", "text")
