"""Extract the main text of web pages by classifying their text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks
from lapidary.sources.tables import read_table

# Elements whose content is never text of the page.
SKIPPED = frozenset("title noscript template iframe svg button select textarea object canvas audio video math".split())
# Of these, the ones that a main element can't be part of: it ends them if their end tag is missing.
UNCLOSED = SKIPPED - {"noscript", "template"}
# Elements that end a drawing or a formula whose end tag is missing.
BREAKOUT = frozenset("article blockquote body div dl h1 h2 h3 h4 h5 h6 main ol p pre section table ul".split())
# Elements that stay within a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that say what the text inside them is.
MAIN_ELEMENTS = frozenset(["article", "main"])
SIDE_ELEMENTS = frozenset(["nav", "footer", "aside", "menu", "dialog"])
# Words in class, id or role that name the parts around an article.
SIDE_NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                       "contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
                       "navigation newsletter notice popup promo promoted recommended related share sharing sidebar "
                       "signup social sponsor sponsored subscribe toolbar widget".split())
# Of these, the ones whose parts hold articles that aren't the page's own.
LISTING_NAMES = frozenset("ad ads advert advertisement advertising comment comments disqus promo promoted recommended "
                          "related sponsor sponsored".split())
# Of these, the ones that inside an article name the place of its own headline.
HEADLINE_NAMES = frozenset(["banner", "header", "masthead"])
# A name that begins like this describes the page's layout: has-sidebar, content-sidebar-wrap.
LAYOUT_WORDS = frozenset(["content", "has", "layout", "no", "with", "without"])
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*(?:(?<=/)>|(?<!/)>.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_LETTERS = re.compile(r"[a-z]+")


# Elements without content or end tag.
VOID = frozenset("area base col embed hr input link meta param source track".split())
DROPPED = -2  # the place of what is no text of the page
FORM = 2  # the place of text in a form: labels of fields, mostly
NAMED_SIDE = -3  # the place of a side part by its name alone: an article inside it is one all the same


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    place: int  # 1 inside an article, 2 in a form, -1 inside a menu, advert or other side part, 0 unknown


def text_blocks(page: str) -> list[Block]:
    """The page's text as flat blocks, in order, markup removed and character references decoded."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_elements: list[tuple[str, int]] = []
    in_link = False
    paragraph: int | None = None  # the place of an open paragraph that has attributes of its own

    def place_here() -> int:
        return open_elements[-1][1] if open_elements else 0

    def skipped() -> bool:
        return bool(open_elements) and open_elements[-1][1] == DROPPED

    def close_block() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            links = len(html.unescape("".join(linked)).split())
            place = place_here() if paragraph is None else paragraph
            found.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), max(place, -1)))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if skipped():
            return
        parts.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name in INLINE:
            if name == "a":
                in_link = not token[2]
            elif name == "br":
                add(" ")
            continue
        if not name:
            if token[1]:
                close_block()
            continue
        close_block()
        in_link = False
        paragraph = None
        if not token[2] and skipped():
            for i, (around, place) in enumerate(open_elements):
                if place == DROPPED:  # the element that began it
                    if (name == "body" or name in MAIN_ELEMENTS and around in UNCLOSED
                            or name in BREAKOUT and around in ("svg", "math") and i == len(open_elements) - 1):
                        del open_elements[i:]
                    break
        if name == "p":
            if token[4] and not token[2]:
                paragraph = _place(name, token[4], place_here())
            continue
        if token[2]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    del open_elements[i:]
                    break
        elif not token[4].endswith("/"):
            if name not in VOID:
                place = _place(name, token[4], place_here())
                if place == FORM and name == "form" and not found:
                    place = place_here()  # it may hold the whole page
                open_elements.append((name, place))
    add(page[at:])
    close_block()
    return found


def _place(name: str, attributes: str, around: int) -> int:
    """The place of text in an element, given the place of the element itself."""
    if around == DROPPED or name in SKIPPED:
        return DROPPED
    if name in MAIN_ELEMENTS:
        return 1 if around >= 0 or around == NAMED_SIDE else around
    if name in ("html", "body"):
        return 0
    if around == -1 or name in SIDE_ELEMENTS or name == "header" and around != 1:
        return -1
    values = " ".join(_NAMES.findall(attributes)).lower().replace('"', " ").replace("'", " ") if attributes else ""
    words = [_LETTERS.findall(value) for value in values.split()]
    names = SIDE_NAMES.intersection(word for name_words in words if not LAYOUT_WORDS.intersection(name_words[:1])
                                    for word in name_words)
    if around == 1:
        names -= HEADLINE_NAMES
    if names:
        return NAMED_SIDE if LISTING_NAMES.isdisjoint(names) else -1
    if around == NAMED_SIDE:
        return around
    return FORM if name == "form" else around


# Labelled text blocks: place; words and link density of the block, of the one before and of the one
# after (0 and 0 at either end of the page); 1 for main text, 0 for the rest. Written by hand after
# common page layouts.
LABELLED_BLOCKS = (
    (1, 9, 0.0, 6, 0.0, 60, 0.0, 1), (1, 60, 0.0, 9, 0.0, 45, 0.0, 1), (1, 1, 0.0, 50, 0.0, 30, 0.1, 1),
    (1, 2, 0.0, 3, 0.0, 12, 0.0, 1), (1, 14, 0.0, 80, 0.0, 11, 0.0, 1), (1, 40, 0.3, 70, 0.0, 50, 0.0, 1),
    (1, 3, 0.0, 1, 1.0, 5, 0.0, 1), (1, 4, 0.0, 2, 0.0, 9, 0.5, 1), (1, 120, 0.1, 0, 0.0, 0, 0.0, 1),
    (1, 6, 1.0, 50, 0.0, 5, 1.0, 1), (1, 5, 1.0, 6, 1.0, 7, 1.0, 1), (1, 2, 1.0, 30, 0.0, 2, 1.0, 1),
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 1, 1.0, 1, 1.0, 7, 0.0, 0), (-1, 8, 0.0, 1, 1.0, 12, 0.0, 0),
    (-1, 45, 0.0, 20, 0.0, 30, 0.0, 0), (-1, 90, 0.0, 60, 0.0, 4, 0.0, 0), (-1, 14, 0.0, 50, 0.0, 0, 0.0, 0),
    (-1, 25, 0.1, 80, 0.0, 2, 1.0, 0), (-1, 3, 0.0, 70, 0.0, 40, 0.0, 0), (-1, 30, 0.0, 0, 0.0, 60, 0.0, 0),
    (0, 70, 0.0, 8, 0.0, 55, 0.0, 1), (0, 55, 0.1, 70, 0.0, 6, 0.3, 1), (0, 8, 0.0, 1, 1.0, 70, 0.0, 1),
    (0, 6, 0.0, 60, 0.0, 48, 0.0, 1), (0, 30, 0.0, 25, 0.0, 40, 0.0, 1), (0, 18, 0.0, 35, 0.0, 28, 0.0, 1),
    (0, 22, 0.2, 90, 0.0, 3, 1.0, 1), (0, 100, 0.0, 0, 0.0, 0, 0.0, 1), (0, 12, 0.0, 40, 0.0, 66, 0.1, 1),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 3, 1.0, 80, 0.0, 4, 1.0, 0), (0, 5, 0.0, 2, 1.0, 3, 1.0, 0),
    (0, 4, 0.5, 5, 0.4, 2, 1.0, 0), (0, 7, 0.0, 0, 0.0, 1, 1.0, 0), (0, 9, 0.3, 3, 1.0, 0, 0.0, 0),
    (0, 25, 0.9, 4, 1.0, 6, 1.0, 0), (0, 40, 0.8, 60, 0.0, 12, 0.0, 0), (0, 2, 0.0, 4, 1.0, 5, 0.0, 1),
    (0, 6, 0.0, 5, 0.0, 3, 0.0, 1), (0, 15, 0.6, 20, 0.0, 8, 0.7, 0), (0, 10, 0.0, 3, 0.8, 6, 0.5, 0),
    (1, 35, 0.2, 2, 1.0, 4, 0.0, 1), (1, 2, 0.0, 1, 1.0, 3, 0.0, 1), (1, 7, 0.0, 5, 0.0, 4, 0.0, 1),
    (-1, 60, 0.0, 90, 0.0, 80, 0.0, 0), (-1, 100, 0.0, 15, 0.0, 9, 0.0, 0), (-1, 20, 0.0, 40, 0.0, 50, 0.0, 0),
    (0, 28, 0.1, 60, 0.0, 5, 0.2, 1), (0, 65, 0.2, 40, 0.0, 4, 1.0, 1), (0, 4, 0.0, 3, 0.0, 6, 0.0, 1),
    (0, 5, 0.0, 6, 0.2, 2, 0.0, 1), (0, 50, 0.7, 30, 0.0, 20, 0.1, 0), (0, 33, 0.6, 80, 0.1, 45, 0.0, 0),
    (0, 5, 0.0, 40, 0.0, 6, 0.0, 1), (0, 8, 0.0, 7, 0.0, 9, 0.0, 1), (0, 3, 0.0, 6, 0.0, 30, 0.0, 1),
    (0, 4, 0.0, 5, 0.0, 0, 0.0, 1), (0, 12, 0.0, 0, 0.0, 0, 0.0, 1), (0, 10, 0.0, 50, 0.0, 0, 0.0, 1),
    (0, 4, 0.0, 0, 0.0, 0, 0.0, 1), (0, 6, 0.0, 9, 0.0, 1, 1.0, 1), (0, 3, 0.0, 0, 0.0, 60, 0.0, 1),
    (0, 2, 0.0, 0, 0.0, 2, 1.0, 0), (0, 5, 0.0, 0, 0.0, 3, 1.0, 0), (0, 4, 0.0, 1, 1.0, 25, 0.0, 1),
    (0, 5, 0.0, 2, 1.0, 0, 0.0, 0), (0, 3, 0.0, 1, 1.0, 1, 1.0, 0), (0, 6, 0.0, 5, 1.0, 4, 1.0, 0),
    (0, 2, 0.0, 1, 0.0, 1, 1.0, 1), (0, 3, 0.0, 2, 0.0, 1, 1.0, 1), (0, 4, 0.0, 3, 0.0, 2, 1.0, 1),
    (1, 1, 0.0, 7, 1.0, 0, 0.0, 1), (1, 4, 0.0, 2, 1.0, 1, 0.0, 1), (1, 2, 0.0, 3, 1.0, 1, 1.0, 1),
    (1, 3, 1.0, 1, 1.0, 0, 0.0, 1), (1, 1, 0.0, 0, 0.0, 2, 1.0, 1), (1, 5, 0.6, 4, 0.8, 2, 0.5, 1),
    (1, 60, 0.0, 0, 0.0, 6, 1.0, 1), (0, 60, 0.0, 0, 0.0, 3, 1.0, 1), (0, 35, 0.1, 0, 0.0, 9, 1.0, 1),
    (1, 8, 0.9, 30, 0.0, 40, 0.0, 1), (0, 6, 1.0, 40, 0.0, 5, 1.0, 0), (0, 3, 1.0, 2, 1.0, 50, 0.0, 0),
    (2, 2, 0.0, 40, 0.0, 6, 0.0, 0), (2, 1, 0.0, 2, 0.0, 3, 0.0, 0), (2, 5, 0.0, 3, 0.0, 0, 0.0, 0),
    (2, 9, 0.2, 60, 0.0, 2, 0.0, 0), (2, 3, 0.0, 30, 0.0, 50, 0.0, 0), (2, 12, 0.0, 2, 0.0, 9, 0.0, 0),
    (2, 60, 0.0, 0, 0.0, 0, 0.0, 1), (2, 45, 0.0, 30, 0.0, 8, 0.0, 1), (2, 80, 0.1, 5, 0.0, 40, 0.0, 1),
)


class Split(NamedTuple):
    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


def train_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Split | bool:
    """A decision tree over numeric features, split where Gini impurity falls most."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        steps = np.unique(rows[:, feature])
        for limit in (steps[1:] + steps[:-1]) / 2:
            low = rows[:, feature] < limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return bool(share >= 0.5)
    _, feature, limit, low = best
    return Split(feature, limit, train_tree(rows[low], labels[low], depth - 1),
                 train_tree(rows[~low], labels[~low], depth - 1))


def classify(tree: Split | bool, features: tuple[float, ...]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] < tree.limit else tree.high
    return tree


def main_text(page: str, tree: Split | bool) -> str:
    """The page's main text: blocks the tree accepts, one to a line."""
    found = text_blocks(page)
    sides = [(0, 0.0), *((block.words, block.link_density) for block in found), (0, 0.0)]
    return "\n".join(block.text for i, block in enumerate(found)
                     if classify(tree, (block.place, *sides[i + 1], *sides[i], *sides[i + 2])))


def extract_text(pages: DataFrame, labelled: tuple = LABELLED_BLOCKS) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, to the other columns of ``pages``.

    Every block of text is judged by its word count and link density, those of its two neighbours,
    and whether the markup around it names an article or a side part; the decision tree is trained
    on ``labelled`` when the job is planned. A null, empty or text-free page gives an empty text;
    repeated rows give equal texts; a column already called text is replaced.
    """
    table = np.array(labelled, dtype=float)
    tree = train_tree(table[:, :-1], table[:, -1])
    others = [name for name in pages.columns if name not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            texts = [main_text(page or "", tree) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), pa.array(texts, pa.string())],
                                             names=[*others, "text"])

    return pages.select(*others, "html").mapInArrow(extract, pages.select(*others).schema.add("text", "string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text",
                                                                       F.length("text").cast("long").alias("n_chars"))
