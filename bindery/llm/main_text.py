"""Main text of web pages, found by agreement between the pages of a host.

Pages of one host share a template.  Each page scores its containers by the share of the
page's prose that they hold.  Spark adds those scores up per host and *generalised path*
(tags and classes from the root, digits masked), and picks the deepest path that holds
nearly all prose.  That path shows where the article is, not where it ends: titles, leads and
closing parts often stand beside it.  So of the containers beside it, only those are left out
whose text is the same on different pages of the host, and lists of links.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_parquet, slices, store

#: A path is deep enough while it holds this share of the prose of the best one.
ENOUGH = 0.8
#: A container belongs to the template if so many different pages, and all others, repeat its text.
REPEATED = 5
#: So many blocks of nothing but links are a menu.
MENU = 3

# Elements that hold other blocks and so can be the place of the main text.
_CONTAINERS = set("body main article section div td center".split())
# Elements that begin and end a block of text.
_BLOCKS = _CONTAINERS | set("html head title p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table "
                            "thead tbody tfoot tr th caption figure figcaption address hr details summary "
                            "header footer nav aside form fieldset".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that are never part of an article.
_NEVER = set("head title script style noscript template nav header footer aside form button select "
             "textarea iframe object svg canvas dialog menu".split())
# Words in class names, ids and roles that mark what surrounds an article.
_MARKS = set("ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar "
             "navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget comment "
             "comments respond disqus notice notices cookie cookies consent popup modal newsletter "
             "subscribe share sharing social related recommended login signup search contentinfo "
             "complementary".split())
# Words that may stand beside a mark.  With any other word, as in entry-header or has-sidebar, a name marks nothing.
_BESIDE = set("site top bottom left right main primary secondary global area bar box block button buttons container form "
              "icons inner item items links list posts articles slot thread unit widgets wrap wrapper".split())
# Readers may write more than the author, so the size of their part says nothing.
_READERS = set("comment comments respond disqus".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# What is nested deeper counts as part of the element at this depth.
_DEEPEST = 64
_CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
                      "th": {"td", "th"}, "option": {"option"}}


def _marks(*names: str | None) -> set[str]:
    """The words in class names, ids and roles that mark an element as no part of an article."""
    found: set[str] = set()
    for name in " ".join(n or "" for n in names).lower().split():
        words = set(re.findall("[a-z][a-z]+", name))
        if words <= _MARKS | _BESIDE:
            found |= words & _MARKS
    return found


class _Page(HTMLParser):
    """Collects the blocks of a page with the path of the container that holds each.

    Marked elements are left out, but for those whose numbers are in ``kept``.
    """

    def __init__(self, html: str, kept: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.kept, self.marked = kept, 0
        # Tag, path so far, whether it is never text, marked elements, whether it is in a link.
        self.open: list[tuple[str, str, bool, tuple[int, ...], bool]] = []
        self.count: Counter[str] = Counter()  # open elements by tag
        self.title = 0  # how many elements are open up to an article's own header, if that is open
        self.around: tuple[int, ...] | None = None  # the marked elements around the first article
        self.sizes: dict[int, int] = defaultdict(int)  # characters in each marked element, and in the page as 0
        self.readers: set[int] = set()
        self.blocks: list[tuple[str, str, int]] = []  # path, text, characters in links
        self.words: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self.end_block()

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = self.rawdata.find("-->", i + 2)
        return len(self.rawdata) if end < 0 else end + 3  # without an end, it takes the rest of the page

    def parse_html_declaration(self, i: int) -> int:
        end = self.rawdata.find(">", i)  # browsers skip whatever else begins with <! up to here
        return len(self.rawdata) if end < 0 else end + 1

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1][1] if self.open else "", text, self.linked))
        self.words, self.linked = [], 0

    def pop_to(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, looking no further than ``within``."""
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.count.subtract(element[0] for element in self.open[i:])
                del self.open[i:]
                if i < self.title:
                    self.title = 0
                return
            if self.open[i][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in _BLOCKS:
            self.end_block()
            self.pop_to({"p"}, _CONTAINERS)
            if tag in _CLOSED_BY_SIBLING:
                self.pop_to(_CLOSED_BY_SIBLING[tag], {"ul", "ol", "dl", "table"})
        if tag in _VOID:
            return
        path, never, marked, linked = self.open[-1][1:] if self.open else ("", False, (), False)
        around, found = (never, marked, linked), dict(attrs)
        names = (found.get("class") or "").lower()
        if tag in _CONTAINERS and path.count("/") < _DEEPEST:
            path += "/" + ".".join([tag, *sorted(re.sub(r"\d+", "#", names).split())])
        if tag == "header" and self.count["article"] and not never:
            self.title = len(self.open) + 1
        if tag in _HEADINGS:
            # A heading belongs to the text around it, and the title in an article's header to the article.
            never = never and self.title != len(self.open) or "hidden" in found
            marks = set()
        else:
            never = never or tag in _NEVER or "hidden" in found
            marks = _marks(names, found.get("id"), found.get("role"))
        linked = linked or tag == "a"
        if tag in ("main", "article"):
            if self.around is None and not marks and not never and self.readers.isdisjoint(marked):
                self.around = marked
        elif marks and tag not in ("html", "body") and len(marked) < _DEEPEST:
            self.marked += 1
            marked += (self.marked,)
            if not marks.isdisjoint(_READERS):
                self.readers.add(self.marked)
        # Elements that change nothing need no place, unless the end of one could be taken for another's.
        if tag in _BLOCKS or around != (never, marked, linked) or self.count[tag]:
            self.open.append((tag, path, never, marked, linked))
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
        self.pop_to({tag}, _CONTAINERS - {tag} if tag not in _CONTAINERS else set())

    def handle_data(self, data: str) -> None:
        never, marked, linked = self.open[-1][2:] if self.open else (False, (), False)
        if never:
            return
        if not linked:
            for number in (0, *marked):
                self.sizes[number] += len(data.strip())
        if self.kept.issuperset(marked):
            self.words.append(data)
            if linked:
                self.linked += len(data)


def _blocks(html: str) -> list[tuple[str, str, int]]:
    """The blocks of a page outside marked elements.

    A mark does not count on an element around the first article or, in a page without article
    elements, around most of the prose.
    """
    page = _Page(html)
    wrong = set(page.around or ())
    if page.around is None:
        wrong = {number for number, size in page.sizes.items()
                 if number and number not in page.readers and size >= ENOUGH * page.sizes[0] > 0}
    return _Page(html, frozenset(wrong)).blocks if wrong else page.blocks


def container_shares(blocks: list[tuple[str, str, int]]) -> dict[str, float]:
    """The share of a page's prose (text outside links) below each container path."""
    held: dict[str, int] = defaultdict(int)
    for path, text, linked in blocks:
        held[path] += max(0, len(text) - linked)
    shares: dict[str, float] = defaultdict(float)
    for path, prose in held.items():
        for place in _places(path):
            shares[place] += prose
    total = shares.get("", 0)
    return {path: prose / total for path, prose in shares.items()} if total else {}


def _places(path: str) -> list[str]:
    """A path and all that enclose it, from the root."""
    steps = path.split("/")
    return ["/".join(steps[:depth]) for depth in range(1, len(steps) + 1)]


def _below(path: str, place: str) -> bool:
    return path == place or path.startswith(place + "/")


def main_text(html: str, path: str | None, repeated: list[str] | None = None) -> str:
    """The blocks of a page without the menus and the ``repeated`` containers beside its article.

    The article is around ``path``, or around the page's own best path if most prose is elsewhere.
    """
    blocks = _blocks(html)
    shares = container_shares(blocks)
    if shares and (path is None or shares.get(path, 0) < ENOUGH):
        path = max((p for p, share in shares.items() if share >= ENOUGH), key=lambda p: p.count("/"))
    if shares:
        sizes = Counter(p for p, _, _ in blocks)
        same = {place for place in repeated or [] if not _below(path, place)}
        template = {p for p in sizes if not _below(p, path) and not _below(path, p) and (
            shares[p] == 0 and sizes[p] >= MENU or not same.isdisjoint(_places(p)))}
        blocks = [b for b in blocks if b[0] not in template]
    return "\n\n".join(text for _, text, _ in blocks)


_VOTES = "array<struct<path: string, share: double, digest: bigint, page: bigint>>"


def _votes(pages: pa.Array) -> pa.Array:
    """For each container path of a page: its share of the prose, and digests of its text and of the page's."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("share", pa.float64()), ("digest", pa.int64()),
                               ("page", pa.int64())]))

    def votes(html: str) -> list[dict]:
        blocks, digests = _blocks(html), defaultdict(xxhash.xxh3_64)
        for path, text, _ in blocks:
            for place in _places(path):
                digests[place].update(text + "\n")
        found = {place: digest.intdigest() >> 1 for place, digest in digests.items()}
        return [{"path": path, "share": share, "digest": found[path], "page": found[""]}
                for path, share in container_shares(blocks).items()]
    return pa.array([votes(html or "") for part in slices(pages) for html in part.to_pylist()], kind)


def _extract(pages: pa.Array, paths: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array([main_text(html or "", path, same)
                     for part, places, others in zip(slices(pages), slices(paths), slices(repeated))
                     for html, path, same in zip(part.to_pylist(), places.to_pylist(), others.to_pylist())],
                    pa.string())


# Tasks that may share the pages of one host.
HOST_PARTS = 32


def host_of(url: str = "url"):
    """The lower-case host name of a URL, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)),
                      F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """What the pages of each host agree on: ``host, path, repeated``.

    ``path`` is the container around most prose; ``repeated`` are the containers outside it that
    have the same text wherever they occur, on ``REPEATED`` or more different pages.
    """
    # Each page sets one bit of 64, so the bits set are a lower bound for the number of different pages.
    bit = F.expr("shiftleft(1L, cast(vote.page % 64 as int))")
    votes = store(pages.select(host_of().alias("host"), F.explode(F.arrow_udf(_votes, _VOTES)("html")).alias("vote"))
                  .groupBy("host", "vote.path").agg(
                      F.sum("vote.share").alias("votes"), F.bit_count(F.bit_or(bit)).alias("pages"),
                      (F.min("vote.digest") == F.max("vote.digest")).alias("same")), "main_text")
    best = votes.groupBy("host").agg(F.max("votes").alias("most"))
    depth = F.length("path") - F.length(F.replace(F.col("path"), F.lit("/"), F.lit("")))
    paths = (votes.join(best, "host").where(F.col("votes") >= ENOUGH * F.col("most"))
             .groupBy("host").agg(F.max_by("path", F.struct(depth, "votes", "path")).alias("path")))
    repeated = (votes.where(F.col("same") & (F.col("pages") >= REPEATED))
                .join(paths.select("host", F.col("path").alias("place")), "host")
                .where(~F.startswith(F.concat("path", F.lit("/")), F.concat("place", F.lit("/"))))
                .groupBy("host").agg(F.collect_list("path").alias("repeated")))
    return paths.join(repeated, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, reader comments and
    what a host's pages repeat beside their articles are left out.  White space inside a block becomes one blank, and blocks are joined by an
    empty line.  A NULL or text-free html gives the empty text; pages without a host vote
    together; repeated rows each get their own result row.
    """
    # A large host is dealt out in parts, each of which meets its own copy of the host's path.
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int")
    paths = host_paths(pages).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (pages.select("page_id", "url", "html", host_of().alias("host"), part.alias("part"))
            .join(paths, ["host", "part"], "left")
            .select("page_id", "url", F.arrow_udf(_extract, "string")("html", "path", "repeated").alias("text")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page, and its length in characters."""
    return extract_main_text(read_parquet(spark, base, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
