"""Main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks.  Each block's tags, names, links and
wording say how much it looks like content or like boilerplate; these scores
become the capacities to the two terminals of a graph.  Neighbouring blocks,
and blocks under one parent, are tied by edges whose capacity is the price of
labelling them differently.  The minimum cut is the cheapest labelling as a
whole: a short line inside an article stays, a long one inside a menu goes.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A comment, a tag with its attributes, or a declaration; a lone "<" is text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/<>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

# Elements whose content is never text of the page.
SKIPPED = set(
    "script style noscript template head title svg math iframe object canvas audio video textarea select button datalist".split()
)
# Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
CLOSED_BY_NEXT = set("p li td th tr dt dd option".split())
BOILERPLATE_TAGS = set("nav footer aside form menu dialog search".split())
ARTICLE_TAGS = {"article", "main"}
# Words in class, id and role names that mark menus, adverts, notices and reader comments.
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|comments?|replies|"
    r"disqus|respond|sidebar|side-bar|widgets?|menu|nav|navbar|navigation|breadcrumbs?|footer|foot|masthead|topbar|toolbar|"
    r"contentinfo|complementary|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|popup|modal|"
    r"pagination|pager|copyright)(?=$|[\s_-])",
    re.IGNORECASE,
)
COMMENT_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies|ads?|advert\w*|related|teaser)(?=$|[\s_-])", re.IGNORECASE)

# Of these, the ones that name what an element holds.  The others may also describe the
# layout of a wrapper around the whole page, such as "sidebar-right".
CONTENTS_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|consent|gdpr|notices?|alert|comments?|reply|replies|disqus|respond|"
    r"related|recommended|newsletter|subscribe|popup|modal|copyright)(?=$|[\s_-])",
    re.IGNORECASE,
)
# "has-sidebar" or "no-comments" tells what the page has around the element.
LAYOUT_REMARK = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without|hide|show)[_-]\S+", re.IGNORECASE)
INLINE_ADVERT = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsored)(?=$|[\s_-])", re.IGNORECASE)
VOID_TAGS = set("area base col embed img input link meta param source track wbr".split())

SAME_PARENT, NEXT_BLOCK, SIBLING = 15, 3, 8


@dataclass(slots=True)
class Place:
    """An open element and what its ancestors say about the text inside."""

    tag: str
    number: int
    boilerplate: bool
    article: bool
    doubtful: tuple[int, ...] = ()  # elements around it that may be boilerplate, or wrap the page


@dataclass(slots=True)
class Block:
    text: str
    parent: int
    tag: str
    boilerplate: bool
    article: bool
    linked: int
    doubtful: tuple[int, ...]


def _names(attributes: str) -> str:
    """The class, id and role names of an element, without remarks on the layout."""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""
    return LAYOUT_REMARK.sub("", names)


def _enter(parent: Place, tag: str, attributes: str, number: int) -> Place:
    names = _names(attributes)
    marked = parent.boilerplate or bool(attributes and HIDDEN.search(attributes))
    if tag in ARTICLE_TAGS:
        around = parent.doubtful[:-1] if parent.tag == "form" else parent.doubtful
        return Place(tag, number, marked or bool(names and COMMENT_NAME.search(names)), True, around)
    doubtful = parent.doubtful
    if tag not in ("html", "body"):
        marked = marked or (tag in BOILERPLATE_TAGS and tag != "form") or (tag == "header" and not parent.article)
        marked = marked or bool(names and CONTENTS_NAME.search(names))
        if tag == "form" or (names and BOILERPLATE_NAME.search(names)):
            doubtful = (*doubtful, number)
    return Place(tag, number, marked, parent.article, doubtful)


def settle_wrappers(blocks: list[Block]) -> None:
    """Decide what the doubtful elements are: a form or "sidebar-right" that holds most of the page's prose wraps the page.

    Blocks inside the others become boilerplate.  Where the page has an
    article, its text is what counts.
    """
    prose = [b for b in blocks if not b.boilerplate and 2 * b.linked <= len(b.text)]
    prose = [b for b in prose if b.article] or prose
    held: dict[int, int] = {}
    for block in prose:
        for element in block.doubtful:
            held[element] = held.get(element, 0) + len(block.text)
    half = sum(len(block.text) for block in prose) / 2
    for block in blocks:
        block.boilerplate = block.boilerplate or any(held.get(element, 0) <= half for element in block.doubtful)


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, white space joined, references decoded."""
    open_elements = [Place("", 0, False, False)]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = position = number = links = 0
    skipping = advert = ""
    nested = 0

    def finish() -> None:
        nonlocal linked
        text = "".join(parts)
        text = " ".join((unescape(text) if "&" in text else text).split())
        parts.clear()
        if text:
            place = open_elements[-1]
            parent = open_elements[-2] if place.tag in CLOSED_BY_NEXT and len(open_elements) > 1 else place
            blocks.append(Block(text, parent.number, place.tag, place.boilerplate, place.article, linked, place.doubtful))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if links:
            linked += len(text)

    for markup in MARKUP.finditer(html):
        tag = (markup[2] or markup[5] or "").lower()
        closing = bool(markup[1] or markup[4])
        if skipping:
            if closing and tag == skipping:
                skipping, position = "", markup.end()
            elif tag == "body" and skipping == "head":
                skipping, position = "", markup.start()
            else:
                continue
        if markup.start() > position and not advert:
            add(html[position : markup.start()])
        position = max(position, markup.end())
        if advert and tag not in BLOCKS:
            nested += (tag == advert) * (-1 if closing else 1)
            advert = advert if nested else ""
            continue
        advert = ""  # an inline advert ends with its block at the latest
        if tag in SKIPPED:
            skipping = "" if closing else tag
        elif tag and tag not in BLOCKS and tag not in VOID_TAGS and not closing and INLINE_ADVERT.search(_names(markup[3] or markup[6] or "")):
            advert, nested = tag, 1
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            finish()
            if closing:
                depth = len(open_elements) - 1
                while depth and open_elements[depth].tag != tag:
                    depth -= 1
                if depth:
                    del open_elements[depth:]
            elif tag != "hr":
                if open_elements[-1].tag == "p" or (tag in CLOSED_BY_NEXT and open_elements[-1].tag == tag):
                    open_elements.pop()
                number += 1
                open_elements.append(_enter(open_elements[-1], tag, markup[3] or markup[6] or "", number))
    if not skipping and not advert and position < len(html):
        add(html[position:])
    finish()
    settle_wrappers(blocks)
    return blocks


def score(block: Block, page_has_article: bool) -> int:
    """Above zero: looks like content; below: like boilerplate."""
    points = -100 if block.boilerplate else 0
    if page_has_article:
        points += 40 if block.article else -60
    n_words = block.text.count(" ") + 1
    points += min(30, 2 * n_words) + 10
    points += 10 if block.tag in ("h1", "h2", "h3", "p", "pre", "blockquote") else 0
    points += 5 if block.text[-1] in ".!?:\"'»”…" else 0
    if 2 * block.linked > len(block.text):
        points -= 35
    if block.text[0] == "©":
        points -= 40
    return points


def minimum_cut(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """True for the blocks on the content side of the cheapest cut.

    ``ties`` are (block, block, capacity).  Shortest augmenting paths in
    phases; blocks that no leftover capacity connects to the content terminal
    are boilerplate.
    """
    n = len(scores)
    content, boilerplate = n, n + 1
    target: list[int] = []
    room: list[int] = []
    edges: list[list[int]] = [[] for _ in range(n + 2)]

    def connect(a: int, b: int, forward: int, back: int) -> None:
        edges[a].append(len(target))
        edges[b].append(len(target) + 1)
        target.extend((b, a))
        room.extend((forward, back))

    for block, points in enumerate(scores):
        if points > 0:
            connect(content, block, points, 0)
        elif points < 0:
            connect(block, boilerplate, -points, 0)
    for a, b, capacity in ties:
        connect(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[content] = 0
        queue = deque([content])
        while queue:
            node = queue.popleft()
            for edge in edges[node]:
                if room[edge] and level[target[edge]] < 0:
                    level[target[edge]] = level[node] + 1
                    queue.append(target[edge])
        if level[boilerplate] < 0:
            return [level[block] >= 0 for block in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = content
        while True:
            if node == boilerplate:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                path, node = [], content
            elif tried[node] < len(edges[node]):
                edge = edges[node][tried[node]]
                if room[edge] and level[target[edge]] == level[node] + 1:
                    path.append(edge)
                    node = target[edge]
                else:
                    tried[node] += 1
            elif path:
                node = target[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The article of a page: its content blocks in page order, one per line.

    A null or empty page, and one without content, gives an empty text.
    """
    blocks = read_blocks(html or "")
    if not blocks:
        return ""
    page_has_article = any(block.article and not block.boilerplate for block in blocks)
    scores = [score(block, page_has_article) for block in blocks]
    if min(scores) < 0 < max(scores):
        ties, latest = [], {}
        for number, block in enumerate(blocks):
            sibling = latest.get(block.parent)
            if number and sibling != number - 1:
                ties.append((number - 1, number, NEXT_BLOCK))
            if sibling is not None:
                ties.append((sibling, number, SAME_PARENT if sibling == number - 1 else SIBLING))
            latest[block.parent] = number
        kept = minimum_cut(scores, ties)
    else:
        kept = [points > 0 for points in scores]
    return "\n".join(block.text for block, keep in zip(blocks, kept) if keep)


@F.pandas_udf(T.StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None).astype(object)
