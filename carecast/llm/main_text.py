"""The main text of web pages, by two passes of block rules.

A page is cut into blocks of text. The first pass decides each block from its stop-word
density, its length, the share of its letters inside links and the element it stands in:
running text is content; menus, forms and link lists are not. Blocks too short or odd to
decide on are settled in the second pass, where each takes the label of its nearest
decided neighbour, and content wins a tie.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is that it for on was be with as by this are from at or an not have has but they his her "
    "le la les de des du et un une en que qui est pour dans sur au aux avec ce il elle ne pas par plus "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus "
    "el los las del y se por con no su para al lo como más o pero sus una".split()
)
LEAST_DENSITY = 0.1  # share of stop words from which text of some length is running text
LEAST_LENGTH = 70  # letters below which a block is too short to decide on its own
MOST_LINKS = 0.5  # share of letters in links above which a block is a list of links
LINK_LIST = 3  # links from which such a block is no part of an article either

DROPPED = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<(script|style|title|textarea|noscript|template|svg|iframe|object|select|button)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?>"[^"]*"|'[^']*'|[^'">])*+)>""")
LINK = re.compile(r"<a(?=[\s>])[^>]*>(.*?)</a\s*>", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements, and words in class, id or role names, that mark what surrounds an article.
SURROUNDINGS = frozenset("nav header footer aside form dialog menu".split())
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Of these, words that also stand in names of article parts, as in "related-work" or "share-price".
AMBIGUOUS_NAMES = frozenset("related share sharing social".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset(("article", "main"))


@dataclass
class Block:
    """Text of one block; ``content`` is None until it is decided."""

    article: bool
    content: bool | None = None
    parts: list[str] = field(default_factory=list)
    link_letters: int = 0
    links: int = 0
    text: str = ""


def surrounds(name: str, attributes: str, inside: Callable[[], str] = str) -> bool:
    """Whether an element surrounds an article, by its own name or those in its attributes.

    ``inside`` gives what the element holds: an ambiguous word within a longer name does not
    make running text a surrounding.
    """
    if name in SURROUNDINGS:
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    names = " ".join("".join(found) for found in NAMED.findall(attributes)).lower()
    listed = SURROUNDING_NAMES.intersection(re.split(r"[^a-z]+", names))
    if not listed or listed - AMBIGUOUS_NAMES or not listed.isdisjoint(names.split()):
        return bool(listed)
    return not running_text(inside())


def running_text(source: str) -> bool:
    """Whether markup holds text that the first pass would take for running text."""
    links = sum(len(TAG.sub("", link)) for link in LINK.findall(source))
    text = " ".join(unescape(TAG.sub(" ", source)).split())
    return decide(Block(False, text=text, link_letters=links)) is True


def element(source: str, tags: list[re.Match], at: int) -> str:
    """What the element that opens with the tag number ``at`` holds."""
    name, depth = tags[at][2].lower(), 0
    for tag in tags[at:]:
        if tag[2].lower() == name:
            depth += -1 if tag[1] else 1
            if not depth:
                return source[tags[at].end() : tag.start()]
    return source[tags[at].end() :]


def around_article(tags: list[re.Match]) -> set[int]:
    """Indexes of the tags whose elements hold the page's first article or main element.

    Later articles may be teasers or comments, so they do not protect what is around them.
    """
    first: dict[str, int] = {}
    for i, tag in enumerate(tags):
        name = tag[2].lower()
        if name in ARTICLE and not tag[1] and name not in first and not surrounds(name, tag[3]):
            first[name] = i
    around: set[int] = set()
    for at in first.values():
        opened: dict[str, list[int]] = {}
        for i, tag in enumerate(tags[:at]):
            name = tag[2].lower()
            if not tag[1]:
                opened.setdefault(name, []).append(i)
            elif opened.get(name):
                opened[name].pop()
        around.update(i for own in opened.values() for i in own)
    return around


def blocks_of(page: str) -> list[Block]:
    """Blocks in page order; what stands in menus, forms and the like is one decided block each."""
    source = DROPPED.sub("", page)
    blocks, current, at = [], Block(False), 0
    skipped, depth, in_article, in_link = "", 0, 0, 0

    def end(following: Block) -> Block:
        current.text = " ".join(unescape("".join(current.parts)).split())
        if current.text or current.content is False:
            blocks.append(current)
        return following

    tags = list(TAG.finditer(source))
    around = around_article(tags)
    for i, tag in enumerate(tags):
        closing, name, attributes = tag[1] == "/", tag[2].lower(), tag[3]
        if not skipped:
            piece = source[at : tag.start()]
            current.parts.append(piece)
            current.link_letters += len(piece.strip()) if in_link else 0
        at = tag.end()
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if depth == 0 or (name in ARTICLE and not closing and skipped in SURROUNDINGS):
                skipped = ""
                in_article += name in ARTICLE and not closing
                current = Block(in_article > 0)
        elif not closing and name not in VOID and i not in around and surrounds(name, attributes, partial(element, source, tags, i)):
            current = end(Block(in_article > 0, content=False))
            current = end(Block(in_article > 0))
            skipped, depth, in_link = name, 1, 0
        elif name == "a":
            in_link = 0 if closing else 1
            current.links += in_link
        elif name == "br":
            current.parts.append(" ")
        elif name not in INLINE:
            in_article = max(0, in_article + (-1 if closing else 1)) if name in ARTICLE else in_article
            current, in_link = end(Block(in_article > 0)), 0
    if not skipped:
        current.parts.append(source[at:])
        end(current)
    return blocks


def decide(block: Block) -> bool | None:
    """First pass: True for running text, False for surroundings, None if it can't be told.

    One or two links on a line of their own may belong to an article, a list of links does not.
    """
    letters = len(block.text)
    if block.link_letters > MOST_LINKS * letters:
        return None if block.article and block.links < LINK_LIST else False
    words = block.text.lower().split()
    dense = sum(map(STOP_WORDS.__contains__, words)) >= LEAST_DENSITY * len(words)
    return True if letters >= LEAST_LENGTH and dense else None


def main_text(page: str | None) -> str:
    """The article of a page as one line: its blocks in page order, joined by a space."""
    blocks = blocks_of(page or "")
    marked = any(b.article and b.text for b in blocks)
    for block in blocks:
        if block.content is None:
            block.content = False if marked and not block.article else decide(block)
    # What was removed inside the article says nothing about the text next to it.
    kept = [b for b in blocks if (b.article and b.text) or not marked]
    labels = inherit([b.content for b in kept])
    return " ".join(b.text for b, content in zip(kept, labels) if content and b.text)


def inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the nearest decided label; True wins a tie or if none is."""
    far = len(labels) + 1
    before, after = [], []
    for side, order in ((before, labels), (after, labels[::-1])):
        label, steps = True, far
        for own in order:
            label, steps = (own, 0) if own is not None else (label, min(far, steps + 1))
            side.append((steps, not label))
    return [not min(a, b)[1] for a, b in zip(before, after[::-1])]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text, the main text of each whole html (empty if none), and n_chars.

    A null html counts as empty. Columns named text or n_chars are replaced; others pass.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in batches:
            yield pa.array([main_text(h.as_py()) for h in htmls], pa.string())

    return pages.withColumn("text", extract(F.col("html"))).withColumn("n_chars", F.length("text").cast("long"))
