"""Main text of web pages, from the container that a host's pages agree on.

Each page is cut into blocks of text. Menus, forms, notices, adverts, comments
and the like are recognised by their tags, roles and class names and fall away
with all they hold. Every other block credits its length, less its links, to its
article element or else to all containers around it. Each page then votes for
the lowest container that holds nearly all of its credits. The containers of
one host are compared by their path of tags and classes, with numbers
generalised, and the votes of all pages are summed for each path. The text of a page is then read
from the host's winning path, or from the page's own best container where that
path holds little of its text, as on hosts with several layouts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logis.llm.graph import written
from logis.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements whose content is never part of an article.
OUTSIDE = frozenset(
    "aside button canvas dialog datalist footer form head iframe menu nav noscript object option select script style svg template textarea title".split()
)
OUTSIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu".split())
#: Words in class names and ids that mark the same.
OUTSIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those that an article may use for its own parts, such as a restaurant's menu.
ARTICLE_NAMES = frozenset("menu search".split())
#: A name with one of these describes a layout that holds the article too.
LAYOUT_NAMES = frozenset("with has no without main content wrapper wrap layout page container".split())
CLOSED_BY_BLOCK = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"])
CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
#: The share of a page's credits that its container has to hold.
NEARLY_ALL = 0.9
#: The least share that the host's container has to hold to go before the page's own.
LITTLE = 0.25
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _outside(tag: str, attrs: dict[str, str | None], in_article: bool) -> bool:
    if tag in OUTSIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", ""):
        return True
    if (attrs.get("role") or "") in OUTSIDE_ROLES:
        return True
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        parts = {x.lower() for x in NAME_PARTS.findall(name)}
        if parts & (OUTSIDE_NAMES - ARTICLE_NAMES if in_article else OUTSIDE_NAMES) and not parts & LAYOUT_NAMES:
            return True
        if parts == {"header"} and not in_article:
            return True
    return False


class _Blocks(HTMLParser):
    """Collects blocks as (text, characters in links, paths of the containers around it, credited paths)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, tuple[str, ...], tuple[str, ...]]] = []
        # Open elements: tag, path of containers, whether outside the article, the article's path.
        self.open: list[tuple[str, tuple[str, ...], bool, str]] = [("", ("",), False, "")]
        self.text: list[str] = []
        self.linked = self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, paths, _, article = next(x for x in reversed(self.open) if x[0] in BLOCK or not x[0])
            around = paths[:-1] if tag in CLOSED_BY_BLOCK and len(paths) > 1 else paths
            self.found.append((text, min(self.linked, len(text)), paths, (article,) if article else around))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK:
            self.flush()
            self.leave(CLOSED_BY_BLOCK, BLOCK - CLOSED_BY_BLOCK)
        elif tag in ("br", "td", "th", "img"):
            self.text.append(" ")
        if tag in CLOSED_BY_SAME:
            self.leave({tag}, frozenset(["ul", "ol", "dl", "table", "select"]))
        if tag in VOID:
            return
        _, paths, outside, article = self.open[-1]
        named = dict(attrs)
        outside = outside or _outside(tag, named, bool(article))
        if tag in BLOCK:
            classes = ".".join(sorted(re.sub(r"\d+", "#", named.get("class") or "").split()))
            paths = (*paths, f"{paths[-1]}/{tag}{'.' + classes if classes else ''}")
            if tag == "article" and not article or named.get("itemprop") == "articleBody":
                article = paths[-1]
        self.links += tag == "a"
        self.open.append((tag, paths, outside, article))

    def finish(self) -> None:
        super().close()
        self.flush()

    def leave(self, tags: frozenset[str] | set[str], until: frozenset[str]) -> None:
        """End the innermost open element of `tags`, unless one of `until` lies further in."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.open[at][0]
            if tag in tags:
                self.links -= sum(x[0] == "a" for x in self.open[at:])
                del self.open[at:]
                return
            if tag in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self.flush()
        self.leave({tag}, frozenset() if tag in BLOCK else BLOCK)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def blocks(html: str | None) -> list[tuple[str, int, tuple[str, ...], tuple[str, ...]]]:
    """The blocks of a page that may belong to its article, in page order."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.finish()
    return parser.found


def best_container(found: list[tuple[str, int, tuple[str, ...], tuple[str, ...]]]) -> tuple[str, float] | None:
    """The container that a page votes for, and its score.

    An article element goes before other containers. Of these, the lowest one
    wins that holds `NEARLY_ALL` of the credits and the page's main headings.
    """
    articles: dict[str, float] = defaultdict(float)
    others: dict[str, float] = defaultdict(float)
    headings: dict[str, int] = defaultdict(int)
    for text, linked, paths, credited in found:
        inside = credited[0] != ""
        for path in credited:
            (articles if inside else others)[path] += len(text) - 2 * linked
            headings[path] += not inside and paths[-1][len(credited[-1]) :].split(".")[0] == "/h1"
    if articles and max(articles.values()) > 0:
        return max(articles.items(), key=lambda x: (x[1], x[0]))
    if not others or max(others.values()) <= 0:
        return None
    least = NEARLY_ALL * max(others.values())
    whole = [p for p, score in others.items() if score >= least and headings[p] == headings[""]]
    best = max(whole or [p for p, score in others.items() if score >= least], key=lambda p: (len(p), p))
    return best, others[best]


def main_text(found: list[tuple[str, int, tuple[str, ...], tuple[str, ...]]], path: str | None) -> str:
    """The blocks inside `path`, one a line; inside the page's own best container if `path` holds little of what that does."""
    own = best_container(found)
    if own and sum(len(text) - 2 * linked for text, linked, paths, _ in found if path in paths) < LITTLE * own[1]:
        path = own[0]
    return "\n".join(text for text, _, paths, _ in found if path in paths)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page.

    Returns one row per row of `pages`: the id, the URL and `text`, which is
    empty for a null or empty page and where nothing but menus and the like is
    found. Pages without a host in their URL are read on their own. Repeated
    rows are each answered and vote each.
    """
    ship_package(pages.sparkSession)
    host = F.nullif(F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if own := best_container(blocks(html)):
                    votes[name, own[0]] += own[1]
            columns = [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()), pa.array(votes.values(), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "path", "score"])

    votes = rows.filter("host is not null").select("host", "html").mapInArrow(vote, "host string, path string, score double")
    totals = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    winners, _ = written(totals.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(blocks(h), p) for h, p in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    id_type = rows.schema["id"].dataType.simpleString()
    joined = rows.join(winners, "host", "left").select("id", "url", "html", "path")
    return joined.mapInArrow(extract, f"id {id_type}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
