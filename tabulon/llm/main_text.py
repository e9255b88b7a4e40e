"""Main text of web pages by classifying flat text blocks.

A page is cut into blocks at its block-level tags.  Each block is described by
its word count and link density, those of its neighbours, and the elements it
stands in; a decision tree, grown on the small labelled table below, tells
article text from menus, notices and other surroundings.

Defined results: a null or empty page, or one without article text, gives an
empty text; character references are decoded, white space within a block
becomes one space, blocks are joined by line breaks in page order; pages are
read whole, in time that grows with their length; repeated rows give repeated
results, an empty table an empty one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table

#: Elements without text for readers.
SILENT = "script|style|noscript|template|title|svg|iframe|select|textarea|button"
#: Comments and silent elements, then any other tag.  No tag reaches beyond the next "<" outside quotes, so that
#: unclosed ones cost no search through the rest of the page.
MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?:{SILENT})\b(?:"[^"]*"|'[^']*'|[^'"<>/]|/(?!>))*+/>|<({SILENT})\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[!?][^<>]*+>""",
    re.S | re.I,
)
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
AROUND = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "head"}
#: Names in class, id or role that mark an element as surroundings, alone, after other words or before those of ``PART``.
HINT_NAMES = (
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|gdpr|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|recommended|related|replies|respond|search|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget"
)
PART = r"area|bar|block|body|box|buttons?|container|content|form|inner|items?|left|links?|list|posts|right|section|slot|text|wrap|wrapper|\d+"
HINT = re.compile(
    rf"""\b(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?|'(?:[^']*\s)?|)(?:[^\s"'>_-]+[_-]+)*?(?:{HINT_NAMES})(?:[_-]+(?:{PART}))*(?=[\s"'/>]|\Z)""", re.I
)

#: words, link density, words before, density before, words after, density after, in an article, in surroundings; label.
LABELLED = """
120 0.00   80 0.00   90 0.00  1 0  1
 60 0.05    0 0.00  120 0.02  1 0  1
  1 0.00   70 0.00   40 0.00  1 0  1
  2 0.00    3 0.00    1 0.00  1 0  1
 12 0.00    0 0.00   60 0.00  1 0  1
  8 1.00   50 0.00   45 0.00  1 0  1
 30 0.40   20 0.00    5 0.00  1 0  1
  9 0.00    1 1.00    0 0.00  1 0  1
  7 0.00    0 0.00    3 0.00  1 0  1
 10 0.00    5 0.00   10 0.10  1 0  1
  3 0.00    2 0.00    6 1.00  1 0  1
 14 0.00    9 1.00   18 0.00  1 0  1
200 0.00   11 0.00   16 0.20  1 0  1
  5 0.50    4 0.00    7 0.00  1 0  1
  1 0.00    1 0.00    1 0.00  1 0  1
 35 0.00  150 0.00    9 0.30  1 0  1
  3 1.00    3 1.00    3 1.00  0 1  0
  1 1.00    1 1.00    2 1.00  0 1  0
 15 0.00    2 1.00   80 0.00  0 1  0
 90 0.00   60 0.00    4 0.50  0 1  0
 40 0.10    6 1.00   12 0.00  0 1  0
 25 0.00  110 0.00    0 0.00  1 1  0
 70 0.02   80 0.00   12 0.00  1 1  0
  6 1.00   40 0.00    5 1.00  1 1  0
  2 0.00   30 0.00   20 0.00  1 1  0
 10 0.00    1 1.00   12 0.00  0 1  0
  8 0.00    9 0.00  140 0.00  0 1  0
 12 0.10  200 0.00    0 0.00  0 1  0
  4 0.00    4 0.00   90 0.00  0 1  0
 55 0.00   45 0.00   60 0.00  0 1  0
110 0.01   90 0.00   70 0.03  0 0  1
 45 0.00   12 0.00   60 0.00  0 0  1
 28 0.10   70 0.00   33 0.00  0 0  1
  9 0.00    2 0.00  100 0.00  0 0  1
  4 0.00   60 0.00   55 0.00  0 0  1
 14 0.00   80 0.00    3 0.50  0 0  1
 20 0.15   30 0.00   40 0.10  0 0  1
  5 0.00   45 0.10   22 0.00  0 0  1
110 0.02   80 0.00    6 0.90  0 0  1
 60 0.00   50 0.00    3 1.00  0 0  1
 35 0.00   70 0.00    2 1.00  0 0  1
 90 0.05    3 1.00    5 1.00  0 0  1
  2 1.00    2 1.00    3 1.00  0 0  0
  5 0.80    1 1.00    6 0.90  0 0  0
 40 0.95   10 1.00   12 1.00  0 0  0
 18 0.70   60 0.00    3 1.00  0 0  0
  4 0.00    3 1.00    2 1.00  0 0  0
  7 0.00    1 0.00    4 0.00  0 0  0
  3 0.00    0 0.00    2 1.00  0 0  0
  8 0.20    5 0.00    0 0.00  0 0  0
  6 0.50   90 0.00    4 0.60  0 0  0
  2 1.00    1 1.00    2 0.00  0 0  0
  2 0.00    1 1.00    0 0.00  0 0  0
  1 1.00   40 0.05    1 1.00  0 0  0
"""


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree by Gini impurity: a label, or (column, threshold, tree up to it, tree above)."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for column, values in enumerate(rows.T):
        steps = np.unique(values)
        for cut in (steps[1:] + steps[:-1]) / 2:
            low = values <= cut
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            best = min(best, (impurity, column, cut))
    _, column, cut = best
    if np.isinf(best[0]):
        return bool(labels.mean() >= 0.5)
    low = rows[:, column] <= cut
    return column, cut, grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


def grow_labelled(table: str = LABELLED) -> tuple | bool:
    """The tree of a labelled table kept as text."""
    data = np.array([line.split() for line in table.strip().splitlines()], float)
    return grow(data[:, :-1], data[:, -1] > 0)


def judge(tree: tuple | bool, row: tuple) -> bool:
    while not isinstance(tree, bool):
        column, cut, low, high = tree
        tree = low if row[column] <= cut else high
    return tree


def blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """The text blocks of a page: text, words, link density, in an article, in surroundings."""
    found, text, open_ = [], [], []  # open_: (tag, in an article, in surroundings: 1 by a name, 2 by an element)
    depth = Counter()  # how many elements of each tag are open
    linked = link = at = 0

    def end() -> None:
        nonlocal text, linked
        words = unescape("".join(text)).split()
        if words:
            _, article, around = open_[-1] if open_ else ("", 0, 0)
            found.append((" ".join(words), len(words), min(1.0, linked / len(words)), article, int(around > 0)))
        text, linked = [], 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            text.append(part := html[at : m.start()])
            linked += len(part.split()) if link else 0
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if tag == "a":
            link = not closing
        if tag == "br":
            text.append(" ")
        hinted = not closing and tag not in VOID and bool(m[4]) and HINT.search(m[4]) is not None
        if not tag or tag in INLINE and not hinted:
            continue
        if tag not in INLINE:
            end()
        if closing:
            while depth[tag]:
                last = open_.pop()[0]
                depth[last] -= 1
                if last == tag:
                    break
        elif tag not in VOID and tag not in INLINE and tag not in ("p", "li", "html", "body"):
            _, article, around = open_[-1] if open_ else ("", 0, 0)
            outside = tag in AROUND and not (tag == "header" and article)
            named = hinted or (around and tag not in ARTICLE)  # an article counts wherever a name puts it
            open_.append((tag, int(article or tag in ARTICLE), 2 if outside or around == 2 else int(named)))
            depth[tag] += 1
        elif hinted and tag not in INLINE and tag not in ("html", "body"):
            open_.append((tag, open_[-1][1] if open_ else 0, max(1, open_[-1][2] if open_ else 0)))
            depth[tag] += 1
    text.append(html[at:])
    end()
    return found


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The article text of one page."""
    found = blocks(html or "")
    sizes = [(0, 0.0), *((n, density) for _, n, density, *_ in found), (0, 0.0)]
    return "\n".join(
        text
        for i, (text, n, density, article, around) in enumerate(found)
        if judge(tree, (n, density, *sizes[i], *sizes[i + 2], article, around))
    )


def extract_main_text(pages: DataFrame, *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page with its main ``text``."""
    tree = grow_labelled()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), tree) for h in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*keep, "text"])

    chosen = pages.select(*keep, F.col(html_col).alias("text"))
    return chosen.mapInArrow(run, chosen.schema)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
