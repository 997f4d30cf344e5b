"""Main text of web pages, from flat text blocks and a small decision tree.

A page is read as a flat sequence of text blocks. Each block is described by its word
count and link density, those of the blocks before and after it, and the kind of page
region that holds it. A decision tree trained on a small labelled table tells main
text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "textarea", "select", "button", "svg", "math", "iframe",
          "object", "canvas", "title"}
# Those whose content holds no markup up to their own closing tag.
RAW_TEXT = {"script", "style", "noscript", "textarea", "iframe", "title"}
# Elements that end a block of text and may hold others.
CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul",
              "ol", "dl", "table", "tbody", "thead", "tfoot", "tr", "figure", "details", "dialog", "fieldset",
              "blockquote", "menu", "address", "hgroup", "search", "center"}
# Elements that end a block and close an open paragraph, but hold no others here.
BREAKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "caption", "figcaption", "pre", "hr",
          "summary", "legend", "head", "option"}
SIDE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "search"}
MAIN_ELEMENTS = {"article", "main"}
# Words in a class, id or role that name a side region.
SIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
              "comment", "comments", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login",
              "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
              "notification", "overlay", "pagination", "popup", "promo", "promotion", "recommended", "related",
              "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
              "subscribe", "toolbar", "widget"}
# Those that in a longer name, such as content-sidebar-wrap, tell how the page is laid out.
LAYOUT_WORDS = {"banner", "breadcrumb", "breadcrumbs", "masthead", "menu", "nav", "navbar", "navigation", "search",
                "sidebar", "toolbar", "widget"}
# First words of names that tell what a container has, not what it is.
HAVING_WORDS = {"has", "with", "no", "without"}

# In a tag, a quote opens a value only after an equals sign. What is never closed reaches to
# the end of the page, so each character is read once.
_ATTRIBUTES = r"""(?:[^=>]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW_TEXT}
_SCRIPT_PARTS = re.compile(r"<!--|-->|<(/?)script(?=[\s/>])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])|[^a-zA-Z]+")

# Labelled blocks: words, share of words in links, the same two of the block before and
# of the block after, the region (-1 side, 0 unmarked, 1 main), and whether it is main text.
LABELLED_BLOCKS = [
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (2, 1.0, 1, 1.0, 9, 0.0, -1, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, -1, 0), (45, 0.0, 80, 0.0, 30, 0.1, -1, 0), (120, 0.0, 90, 0.0, 60, 0.0, -1, 0),
    (7, 0.1, 150, 0.0, 0, 0.0, -1, 0), (12, 0.0, 60, 0.0, 3, 1.0, -1, 0), (25, 0.3, 4, 1.0, 4, 1.0, -1, 0),
    (60, 0.0, 3, 0.0, 55, 0.0, -1, 0), (3, 0.0, 40, 0.0, 40, 0.0, -1, 0), (30, 0.0, 0, 0.0, 200, 0.0, -1, 0),
    (8, 0.0, 9, 0.0, 70, 0.0, 1, 1), (1, 0.0, 8, 0.0, 90, 0.0, 1, 1), (70, 0.0, 8, 0.0, 110, 0.0, 1, 1),
    (110, 0.1, 70, 0.0, 2, 0.0, 1, 1), (2, 0.0, 110, 0.1, 40, 0.0, 1, 1), (40, 0.0, 2, 0.0, 6, 0.1, 1, 1),
    (1, 0.0, 1, 0.0, 1, 0.0, 1, 1), (5, 1.0, 60, 0.0, 70, 0.0, 1, 1), (15, 0.5, 30, 0.0, 45, 0.0, 1, 1),
    (3, 0.0, 12, 0.0, 9, 0.2, 1, 1), (300, 0.0, 9, 0.0, 6, 0.1, 1, 1), (1, 1.0, 5, 0.2, 3, 0.0, 1, 1),
    # Short text among links or short text belongs to the article that it stands in.
    (4, 0.0, 3, 1.0, 2, 1.0, 1, 1), (5, 0.0, 4, 0.9, 3, 0.0, 1, 1), (3, 0.0, 2, 0.0, 0, 0.0, 1, 1),
    (6, 0.2, 3, 1.0, 0, 0.0, 1, 1), (2, 0.0, 1, 1.0, 4, 0.0, 1, 1), (2, 0.0, 0, 0.0, 2, 1.0, 1, 1),
    # A link next to other links is a menu there too.
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0), (1, 1.0, 80, 0.0, 1, 1.0, 1, 0), (1, 1.0, 1, 1.0, 0, 0.0, 1, 0),
    (3, 1.0, 40, 0.0, 2, 1.0, 1, 0), (2, 1.0, 2, 1.0, 0, 0.0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0),
    # Unmarked text with few links, alone, first, last or next to a menu.
    (60, 0.0, 5, 0.0, 80, 0.0, 0, 1), (80, 0.0, 60, 0.0, 35, 0.1, 0, 1), (35, 0.1, 80, 0.0, 5, 0.8, 0, 1),
    (25, 0.0, 3, 1.0, 50, 0.0, 0, 1), (150, 0.2, 2, 1.0, 2, 1.0, 0, 1), (20, 0.0, 40, 0.0, 30, 0.0, 0, 1),
    (45, 0.0, 0, 0.0, 0, 0.0, 0, 1), (90, 0.1, 0, 0.0, 0, 0.0, 0, 1), (30, 0.0, 70, 0.0, 0, 0.0, 0, 1),
    (12, 0.0, 0, 0.0, 0, 0.0, 0, 1), (12, 0.0, 50, 0.0, 2, 1.0, 0, 1), (14, 0.1, 80, 0.0, 0, 0.0, 0, 1),
    (18, 0.1, 22, 0.0, 40, 0.0, 0, 1), (16, 0.3, 2, 1.0, 3, 1.0, 0, 1), (40, 0.4, 6, 0.9, 20, 0.8, 0, 1),
    # Short unmarked text belongs to the text before or after it.
    (6, 0.0, 55, 0.0, 70, 0.0, 0, 1), (2, 0.0, 40, 0.0, 90, 0.0, 0, 1), (7, 0.0, 2, 1.0, 60, 0.0, 0, 1),
    (4, 0.0, 30, 0.0, 45, 0.0, 0, 1), (9, 0.0, 3, 0.0, 75, 0.0, 0, 1), (3, 0.0, 0, 0.0, 40, 0.0, 0, 1),
    (5, 0.0, 60, 0.0, 2, 1.0, 0, 1), (2, 0.0, 60, 0.0, 3, 1.0, 0, 1), (8, 0.0, 35, 0.0, 1, 1.0, 0, 1),
    (4, 0.0, 90, 0.0, 0, 0.0, 0, 1), (1, 0.0, 25, 0.0, 0, 0.0, 0, 1), (6, 0.2, 45, 0.1, 2, 0.5, 0, 1),
    # Links, whatever stands beside them, and short text among links.
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 0), (1, 1.0, 0, 0.0, 2, 1.0, 0, 0), (4, 0.9, 60, 0.0, 3, 1.0, 0, 0),
    (12, 0.8, 5, 1.0, 6, 0.9, 0, 0), (40, 0.7, 6, 0.9, 20, 0.8, 0, 0), (3, 1.0, 2, 1.0, 80, 0.0, 0, 0),
    (1, 1.0, 80, 0.0, 1, 1.0, 0, 0), (2, 1.0, 50, 0.0, 0, 0.0, 0, 0), (1, 1.0, 1, 1.0, 0, 0.0, 0, 0),
    (15, 0.9, 70, 0.0, 90, 0.0, 0, 0), (25, 0.8, 0, 0.0, 0, 0.0, 0, 0), (3, 0.7, 40, 0.0, 60, 0.0, 0, 0),
    (4, 0.0, 3, 1.0, 2, 1.0, 0, 0), (5, 0.0, 4, 0.9, 3, 0.0, 0, 0), (3, 0.0, 2, 0.0, 0, 0.0, 0, 0),
    (6, 0.2, 3, 1.0, 0, 0.0, 0, 0), (2, 0.0, 1, 1.0, 4, 0.0, 0, 0), (2, 0.0, 0, 0.0, 2, 1.0, 0, 0),
]


@dataclass
class Block:
    text: str
    words: int
    link_share: float
    region: int


def _side_words(attributes: str) -> set[str]:
    """Words by which class, id and role say that the element itself is a side region."""
    found: set[str] = set()
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).split():
        parts = [w.lower() for w in _CAMEL.split(name) if w]
        side = SIDE_WORDS.intersection(parts)
        if name.lower() == "header":
            found.add("header")
        elif side and parts[0] not in HAVING_WORDS:
            found |= side if side.issuperset(parts) else side - LAYOUT_WORDS
    return found


def _region(tag: str, attributes: str, around: int, lifted_by: set[str]) -> tuple[int, set[str]]:
    """The region of what an element holds, and which main elements in it lift a side region.

    A side element is never lifted, except for a form, which may hold a whole page. A name may mislead: ``main`` lifts any region that only
    a name marks, and ``article`` one that is named by layout words alone, since comments
    and teasers are articles too.
    """
    if tag in MAIN_ELEMENTS:
        return (1, set()) if around >= 0 or tag in lifted_by else (around, lifted_by)
    if tag == "form":
        return -1, set(lifted_by) if around < 0 else set(MAIN_ELEMENTS)
    if tag in SIDE_ELEMENTS:
        return -1, set()
    words = _side_words(attributes) if tag not in ("html", "body") and "=" in attributes else set()
    if not words:
        return around, lifted_by
    lifts = MAIN_ELEMENTS if words <= LAYOUT_WORDS else {"main"}
    return -1, lifts & lifted_by if around < 0 else lifts


def _raw_end(page: str, tag: str, at: int) -> int:
    """Where the closing tag of a raw-text element starts whose content starts at ``at``.

    Within a comment in a script, another script's tags belong to the content. Without a
    closing tag the element reaches to the end of the page.
    """
    if tag != "script":
        end = _RAW_ENDS[tag].search(page, at)
        return end.start() if end else len(page)
    comment = inner = False
    for part in _SCRIPT_PARTS.finditer(page, at):
        if part[1] is None:
            comment = part[0] == "<!--"
            inner = inner and comment
        elif not part[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return part.start()
    return len(page)


def text_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, references decoded and white space collapsed."""
    blocks: list[Block] = []
    pieces: list[str] = []
    linked, in_link, hidden, article_found = 0, False, None, False
    open_elements: list[tuple[str, int, set[str]]] = []  # tag, region of what it holds, what lifts that

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            region = open_elements[-1][1] if open_elements else 0
            blocks.append(Block(text, words, min(1.0, linked / words), region))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and hidden is None:
            pieces.append(text)
            if in_link:
                linked += len(text.split())

    at = 0
    while mark := _MARKUP.search(page, at):
        add(page[at:mark.start()])
        at = mark.end()
        if not mark[2]:
            continue
        closes, tag = bool(mark[1]), mark[2].lower()
        if tag in RAW_TEXT:
            if not closes and not mark[3].endswith("/"):
                at = _raw_end(page, tag, at)
        elif hidden is not None:
            if closes and tag == hidden:
                hidden = None
        elif tag in HIDDEN:
            hidden = None if closes or mark[3].endswith("/") else tag
        elif tag == "a":
            in_link = not closes
        elif tag == "br":
            add(" ")
        elif tag in CONTAINERS or tag in BREAKS:
            end_block()
            in_link = False
            if open_elements and open_elements[-1][0] in BREAKS:
                open_elements.pop()
            if not closes:
                _, around, lifted_by = open_elements[-1] if open_elements else ("", 0, set())
                if article_found:  # later ones in a side region are teasers
                    lifted_by = lifted_by - {"article"}
                region, lifted_by = _region(tag, mark[3], around, lifted_by)
                if around < 0 < region:  # what holds the main text is no side region
                    open_elements = [(t, max(r, 0), lifts) for t, r, lifts in open_elements]
                article_found = article_found or tag == "article" and region > 0
                open_elements.append((tag, region, lifted_by))
            elif tag in CONTAINERS and any(t == tag for t, _, _ in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
    add(page[at:])
    end_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block, with the columns of ``LABELLED_BLOCKS`` but the last."""
    own = np.array([(b.words, b.link_share) for b in blocks], float).reshape(-1, 2)
    none = np.zeros((1, 2))
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), [[b.region] for b in blocks]])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by least Gini impurity: a label, or (column, limit, up to it, above it)."""
    majority = bool(labels.mean() >= 0.5)
    if depth == 0 or labels.min() == labels.max():
        return majority
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit, low
    if best is None:
        return majority
    _, column, limit, low = best
    return column, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | bool:
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1])


def is_main(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def main_text(page: str | None) -> str:
    """The page's main text, blocks joined by an empty line; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    tree = trained_tree()
    return "\n\n".join(b.text for b, row in zip(blocks, block_features(blocks)) if is_main(tree, row))


def extract_text(page: Column) -> Column:
    """Main text of an HTML column; empty for null, empty and text-free pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
