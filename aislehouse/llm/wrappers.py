"""Main text of web pages, by templates induced for each host.

Pages of one host come from a few templates.  The element tree of each page is
laid over that of one page of its host by simple tree matching; elements that
match the same one are in one place.  Those without a partner, as pages of a host
can have several layouts, are in one place when their names and those of all
their ancestors agree.  Text that stands in one place on nearly all pages that
have the place, or on nearly all pages of one layout, is template; where the text
varies is a slot for content.  Slots whose element says that they are navigation,
adverts, forms, comments and the like are left out.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislehouse.llm.alignment import Outline, align
from aislehouse.llm.reputation import host_of
from aislehouse.llm.tables import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body div section article main nav aside header footer form table ul ol dl".split())
#: Elements that end when a like one begins.
CLOSES = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
#: Elements that never hold main text.
ASIDE_TAGS = frozenset(
    "head nav footer aside form script style noscript template button select textarea iframe svg menu dialog object".split()
)
#: Names of classes, ids and roles that say the same of any element.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu nav navbar navigation newsletter notice notices pagination popup promo related respond share "
    "sharing sidebar social sponsor sponsored subscribe teaser toolbar widget".split()
)
#: Words that say it as part of a longer name too, like ``comment-list``.  Others do not: ``entry-header`` is content.
ASIDE_WORDS = frozenset("advert advertisement breadcrumb breadcrumbs comment comments cookie disqus navbar newsletter sidebar".split())

#: Elements that hold a page's content: never template themselves.  Their names often speak of the page
#: (``no-sidebar``), so those of the first two say nothing, and those of the others only as a whole (``teaser``).
PAGE_PARTS = frozenset(("html", "body", "article", "main"))

#: Text is template when it is in its place on this share of at least so many pages.
CONSTANT, LEAST_PAGES = 0.8, 10
#: Templates, and outlines, of up to this many bytes in all are sent to every executor.
BROADCAST_BYTES = 32 << 20

#: The digest of a run of blocks is a polynomial of theirs, modulo a prime.
PRIME, BASE = (1 << 61) - 1, 1_000_003

VOTES = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("page", "place", "text")]))


class Node:
    """An element: its tag, its name for matching, and its content in order."""

    __slots__ = ("tag", "name", "aside", "children")

    def __init__(self, tag: str, names: str = ""):
        names = names.lower()
        words = [] if tag in PAGE_PARTS else re.findall("[a-z]+", names)
        self.tag = tag
        self.name = " ".join([tag, *words])
        self.aside = tag in ASIDE_TAGS or not ASIDE_WORDS.isdisjoint(words)
        if names and not self.aside and tag not in ("html", "body"):
            self.aside = not ASIDE_NAMES.isdisjoint(names.split())
        self.children: list[Node | str] = []


class _Builder(HTMLParser):
    """Builds the tree, to any depth and in linear time."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]
        #: Where in ``open`` the elements of each tag are, and where the containers are.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.containers = [0]

    def _close(self, at: int) -> None:
        """Ends the open elements from place ``at`` on."""
        for node in self.open[at:]:
            self.places[node.tag].pop()
            if node.tag in CONTAINERS:
                self.containers.pop()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES or tag in CONTAINERS:
            innermost = self.containers[-1]
            ended = []
            for end in CLOSES.get(tag, ("p",)):
                places = self.places[end]
                if places and places[-1] > innermost:
                    ended.append(places[bisect(places, innermost)])
            if ended:
                self._close(min(ended))
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
        node = Node(tag, names)
        if tag in ("article", "main") and not node.aside:
            # What holds the page's content is not aside, whatever its name (``has-sidebar``).
            for above in reversed(self.open):
                if above.tag in ASIDE_TAGS or above.tag in PAGE_PARTS:
                    break
                above.aside = False
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in CONTAINERS:
                self.containers.append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("script", "style") and self.open[-1].tag == tag:
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        places = self.places[tag]
        if places and (tag in CONTAINERS or places[-1] > self.containers[-1]):
            self._close(places[-1])

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def _walk(node: Node, left_out: set[int] = frozenset()) -> Iterator[str | Node | None]:
    """What is under ``node`` in page order: text blocks, and elements that are no part of a line.

    After the content of each such element, and of ``node``, comes None.
    """
    run: list[str] = []
    todo: list[str | Node | None] = [None, *reversed(node.children)]
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            run.append(child)
            continue
        shown = child is not None and not child.aside and id(child) not in left_out
        if child is not None and child.tag == "br":
            run.append(" ")
        elif child is not None and child.tag in INLINE:
            if shown:
                todo += reversed(child.children)
        else:
            text = " ".join("".join(run).split())
            run.clear()
            if text:
                yield text
            if shown:
                todo += [None, *reversed(child.children)]
            if shown or child is None:
                yield child


def blocks(node: Node, left_out: set[int] = frozenset()) -> Iterator[str]:
    """The text blocks under ``node`` in page order, white space made single.

    Elements that are aside by tag or name, or whose identity is in ``left_out``,
    are skipped.  Line breaks and inline elements do not end a block.
    """
    return (found for found in _walk(node, left_out) if isinstance(found, str))


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big") % PRIME


_name_digest = lru_cache(maxsize=20_000)(_digest)


def outline(html: str) -> str:
    """The containers of a page in order, each with its depth and tag, as text."""
    found, depths = ["0:"], [0]
    for part in _walk(parse(html)):
        if part is None:
            depths.pop()
        elif not isinstance(part, str):
            depths.append(depths[-1] + (part.tag in CONTAINERS))
            if part.tag in CONTAINERS:
                found.append(f"{depths[-1]}:{part.tag}")
    return ",".join(found)


@lru_cache(maxsize=1000)
def _outline_of(reference: str) -> Outline:
    return Outline((int(depth), tag) for depth, _, tag in (part.partition(":") for part in reference.split(",")))


def placed_texts(root: Node, reference: str | None = None) -> tuple[int, list[tuple[Node, list[tuple[int, int]]]]]:
    """A digest of the page's text, and its containers with text that could be template.

    Each container has two pairs of digests, of its place and of its text there:
    one among all pages, aligned with the outline ``reference``, and one among those
    of the page's layout.  The layout is the set of places outside articles and main
    elements.
    """
    texts: list[str] = []
    found: list[tuple[Node, int, int, int]] = []
    layout: set[int] = set()
    # Containers, each with its depth and tag, and for each open element: itself, its place, the number
    # of blocks before it, whether it is in an article, and how many containers it is in.
    containers: list[tuple[int, str, Node]] = [(0, "", root)]
    above: list[tuple[Node, int, int, bool, int]] = [(root, 0, 0, False, 0)]
    for part in _walk(root):
        if isinstance(part, str):
            texts.append(part)
        elif part is None:
            node, place, start, _, _ = above.pop()
            if node.tag in CONTAINERS and node.tag not in PAGE_PARTS and len(texts) > start:
                found.append((node, place, start, len(texts)))
        else:
            _, place, _, inside, depth = above[-1]
            if part.tag in CONTAINERS:
                depth += 1
                containers.append((depth, part.tag, part))
                place = hash((place, _name_digest(part.name)))
                if not inside:
                    layout.add(place)
            above.append((part, place, len(texts), inside or part.tag in ("article", "main"), depth))
    if not found:
        return 0, []
    partners: dict[int, int] = {}
    if reference:
        matched = align(Outline((depth, tag) for depth, tag, _ in containers), _outline_of(reference))
        partners = {id(containers[i][2]): j for i, j in matched.items()}
    sums = [0]
    for text in texts:
        sums.append((sums[-1] * BASE + _digest(text)) % PRIME)
    own_layout = hash(tuple(sorted(layout)))
    placed = []
    for node, place, start, end in found:
        text = (sums[end] - sums[start] * pow(BASE, end - start, PRIME)) % PRIME
        partner = partners.get(id(node))
        places = (hash((0, place)) if partner is None else hash((1, partner)), hash((own_layout, place)))
        placed.append((node, [(p, hash((p, text))) for p in places]))
    return sums[-1], placed


def votes(html: str, reference: str | None = None) -> list[dict]:
    """The page's places, each once with a null text and once with each text that it has there."""
    page, placed = placed_texts(parse(html), reference)
    pairs = {pair for _, both in placed for pair in both}
    return [{"page": page, "place": p, "text": t} for p, t in pairs | {(p, None) for p, _ in pairs}]


def main_text(html: str, template: Collection[int] = (), reference: str | None = None) -> str:
    """The page's content blocks, one a line.

    Containers whose text in its place is in ``template`` are left out.  Of the
    slots that remain, articles are the content, or else a main element, or else
    all.
    """
    root = parse(html)
    left_out: set[int] = set()
    if len(template):
        constant = set(template)
        left_out = {id(node) for node, both in placed_texts(root, reference)[1] if any(text in constant for _, text in both)}
    slots = next((found for tag in ("article", "main") if (found := _outermost(root, tag))), [root])
    return "\n".join(block for slot in slots for block in blocks(slot, left_out))


def _outermost(root: Node, tag: str) -> list[Node]:
    """The elements ``tag`` that are in no other one and not aside, in page order."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.tag == tag:
            found.append(node)
        else:
            todo += [c for c in reversed(node.children) if not isinstance(c, str) and not c.aside]
    return found


@F.pandas_udf(T.StringType())
def _outlines(html: pd.Series) -> pd.Series:
    return html.map(outline)


@F.pandas_udf(VOTES)
def _votes(html: pd.Series, reference: pd.Series) -> pd.Series:
    return pd.Series([votes(h, r) for h, r in zip(html, reference)], dtype=object)


@F.pandas_udf(T.StringType())
def _main_text(html: pd.Series, template: pd.Series, reference: pd.Series) -> pd.Series:
    return pd.Series([main_text(h, t if t is not None else (), r) if h else "" for h, t, r in zip(html, template, reference)])


def _small(table: DataFrame, size: Column) -> DataFrame:
    """``table``, sent to every executor if its ``size`` is small in all; joined by a shuffle otherwise."""
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else table


def references(pages: DataFrame) -> DataFrame:
    """For each host the outline of one page, the one with the least id."""
    filled = pages.where("html <> ''")
    firsts = filled.groupBy("host").agg(F.min("page_id").alias("page_id"))
    chosen = filled.join(_small(firsts, F.length("host") + 8), ["host", "page_id"]).dropDuplicates(["host"])
    return stored(chosen.select("host", _outlines.asNondeterministic()("html").alias("reference")), "page-outlines")


def induce_templates(pages: DataFrame) -> DataFrame:
    """One row for each host that has a template, with the digests of its texts in their places.

    ``pages`` has ``host``, ``html`` and ``reference``.  Pages with the same text count
    once, so copies of a page do not make its content a template.
    """
    found = pages.where("html <> ''").select("host", F.explode(_votes("html", "reference")).alias("v"))
    counts = found.groupBy("host", "v.place", "v.text").agg(F.count_distinct("v.page").alias("n"))
    often = stored(counts.where(F.col("n") >= CONSTANT * LEAST_PAGES), "page-places")
    places = often.where(F.col("text").isNull() & (F.col("n") >= LEAST_PAGES)).select("host", "place", F.col("n").alias("of"))
    constant = often.where("text is not null").join(places, ["host", "place"]).where(F.col("n") >= CONSTANT * F.col("of"))
    return stored(constant.groupBy("host").agg(F.collect_set("text").alias("template")), "page-templates")


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text and its length for every page; a page without any has an empty one.

    A null or empty html gives an empty text.  Pages without a host are treated
    as one host.  Repeated rows give repeated results.
    """
    hosted = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    hosted = hosted.join(_small(references(hosted), F.length("reference")), "host", "left")
    templates = _small(induce_templates(hosted), 8 * F.size("template"))
    text = _main_text.asNondeterministic()("html", "template", "reference")
    texts = hosted.join(templates, "host", "left").select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
