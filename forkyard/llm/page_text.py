"""The main text of web pages.

A page is cut into flat blocks of text.  Each block is described by its own number of
words and share of linked words, those of the blocks before and after it, and whether
it lies in an element that names itself part of the article or of the page around it.
A decision tree, trained on the small labelled table below, tells which blocks are the
article's.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts

#: Labelled blocks of made-up pages, one page a line, in page order.  A block is written
#: ``<label><place><words>/<linked words>``: ``+`` the article's, ``-`` not; ``i`` inside an element
#: of the article, ``o`` of what surrounds it, ``?`` neither.
LABELLED_PAGES = """
-o6/6 -o10/0 +i8/0 +i8/0 +i34/0 +i60/2 +i5/0 +i120/0 -o9/0
-o12/12 -o25/0 +i5/0 +i70/0 +i1/0 +i2/0 +i90/6 -o30/0 -o45/2 -o7/1
-o4/4 -o4/4 +i9/0 +i3/0 +i11/11 +i80/0 +i22/0 -o60/0 -o55/0
-o3/1 +i6/0 +i200/12 +i6/6 +i150/0 -o14/14 -o20/3
-o8/8 +i7/0 +i12/1 +i45/0 -i4/4 -i6/6 -i5/5 -i7/7 -o10/2
+i10/0 +i1/0
+i7/0 +i400/30 -o300/0
-o5/5 +i7/0 +i40/14 +i35/12 +i28/9 +i3/1 +i44/20 +i12/5 -o8/2 -o40/12
-o9/9 +i4/0 +i18/6 +i9/4 +i14/7 +i6/2 -i5/5 -i4/4 -i6/6 -o30/9
-?1/1 -?1/1 -?2/2 +?7/0 +?55/0 +?80/4 +?9/0 +?65/0 -?8/1
-?6/6 -?7/7 +?9/0 +?40/0 +?4/0 +?120/10 +?30/0 -?5/5 -?6/6 -?9/2
-?2/2 -?3/3 -?4/0 -?3/3 +?8/0 +?90/2 +?75/0 -?3/0 -?2/2 -?6/0
-?5/5 -?5/5 -?3/0 -?5/5 -?6/6 -?4/0
-?6/6 +?6/0 +?70/0 +?85/0 -?5/0
+?5/0 +?90/3 +?40/0 -?8/0
+?6/0 +?70/0 +?30/0 +?20/0
+?60/0 +?45/3 +?100/0
-?7/7 +?5/0 +?50/15 +?45/14 +?60/12 +?38/10 -?6/6
-?12/11 +?6/0 +?35/0 +?28/1 +?50/0 -?14/12 -?4/0
"""

#: Words in an element's class, id or role that mark what surrounds an article.
AROUND = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer form gdpr login menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promotion promoted recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar trending widget".split()
)
#: Words that mark the article itself.
WITHIN = frozenset("article content entry main post story".split())
#: Elements around an article.
AROUND_TAGS = frozenset("aside button dialog footer menu nav noscript object select svg template".split())
#: Elements within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Where a block lies.  An article in a form is one nevertheless, as some pages are a single form.
IN_FORM, OUTSIDE, UNKNOWN, INSIDE = -2, -1, 0, 1

# Comments and elements that hold no text, up to their end or the page's; tags; other declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe|xmp|noembed|noframes)\b.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?![\w-])|aria-hidden\s*=\s*["']?true)""", re.I)
# Names that tell of another part (has-sidebar, ad-free), and the words of all others.
_ELSEWHERE = re.compile(r"\b(?:has|no|with|without)[-_]\w+|\b\w+[-_]free\b", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A block of text, the place of its element and how many of its words are linked."""

    text: str
    place: int
    words: int
    linked: int


def _place(tag: str, attributes: str, around: int) -> int:
    """Where an element's text belongs, given the place of the element around it."""
    if tag in ("html", "body"):
        return around
    names = " ".join(_NAMES.findall(attributes)) if attributes else ""
    words = {word.lower() for word in _WORD.findall(_ELSEWHERE.sub(" ", names))} if names else frozenset()
    if tag == "main" or (tag == "article" and around == IN_FORM):
        return INSIDE
    if tag in AROUND_TAGS or not AROUND.isdisjoint(words) or (attributes and _HIDDEN.search(attributes)):
        return OUTSIDE
    if tag == "form":
        return OUTSIDE if around == INSIDE else IN_FORM
    if around < 0 or around == INSIDE:
        return around
    if tag == "header" or "header" in words:
        return OUTSIDE
    return INSIDE if tag == "article" or not WITHIN.isdisjoint(words) else around


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order, with character references decoded and white space made single spaces."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    how_many: Counter[str] = Counter()
    place, in_link = UNKNOWN, False
    pieces: list[str] = []
    words = linked = at = 0

    def add(piece: str) -> None:
        nonlocal words, linked
        piece = html.unescape(piece) if "&" in piece else piece
        pieces.append(piece)
        size = len(piece.split())
        words += size
        linked += size if in_link else 0

    def end_block() -> None:
        nonlocal words, linked
        if words:
            blocks.append(Block(" ".join("".join(pieces).split()), place, words, linked))
        pieces.clear()
        words = linked = 0

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        _, closing, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        in_link = False
        if tag in EMPTY or tag == "p":  # a paragraph ends with any other block, so it needs no place of its own
            continue
        if not closing:
            open_tags.append((tag, place))
            how_many[tag] += 1
            place = _place(tag, attributes, place)
        elif how_many[tag]:
            while True:
                last, place = open_tags.pop()
                how_many[last] -= 1
                if last == tag:
                    break
    if at < len(page):
        add(page[at:])
    end_block()
    return blocks


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: place, then words and share of linked words of itself, the one before and the one after."""
    sizes = np.zeros((len(blocks) + 2, 2))
    sizes[1:-1] = [(block.words, block.linked / block.words) for block in blocks]
    places = np.array([[float(block.place)] for block in blocks])
    return np.hstack([places, sizes[1:-1], sizes[:-2], sizes[2:]])


def grow_tree(rows: np.ndarray, labels: np.ndarray):
    """A decision tree: a label, or (feature, limit, tree below the limit, tree from the limit on).

    Every split is the one that leaves the least Gini impurity; of equal ones, the first.
    """
    splits = []
    if labels.any() and not labels.all():
        for feature, values in enumerate(map(np.unique, rows.T)):
            for limit in (values[1:] + values[:-1]) / 2:
                below = rows[:, feature] < limit
                impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
                splits.append((round(impurity, 9), feature, limit))
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = min(splits)
    below = rows[:, feature] < limit
    return feature, float(limit), grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


def fit_on(labelled_pages: str = LABELLED_PAGES):
    """The decision tree learnt from a labelled table as written above."""
    rows, labels = [], []
    for line in labelled_pages.split("\n"):
        cells = re.findall(r"([+-])([io?])(\d+)/(\d+)", line)
        if cells:
            places = {"i": INSIDE, "o": OUTSIDE, "?": UNKNOWN}
            rows.append(features([Block("", places[place], int(n), int(linked)) for _, place, n, linked in cells]))
            labels += [label == "+" for label, *_ in cells]
    return grow_tree(np.vstack(rows), np.array(labels))


def main_text(page: str, tree) -> str:
    """The blocks that the tree takes for the article's, joined by single spaces."""
    blocks = blocks_of(page)
    if not blocks:
        return ""
    kept = []
    for block, row in zip(blocks, features(blocks).tolist()):
        verdict = tree
        while not isinstance(verdict, bool):
            feature, limit, below, above = verdict
            verdict = below if row[feature] < limit else above
        if verdict:
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The main text of every page, from its whole markup.

    Returns the id columns, ``text`` and ``n_chars``, its code points; other columns are
    not carried, so their names cannot clash.  A null or empty page, and one without an
    article, has an empty text.  Unclosed elements end with the element around them, and an
    unclosed comment or script with the page.  Null and repeated ids keep their rows; an
    empty table gives an empty result.  Nothing is shuffled.
    """
    tree = fit_on()
    rows = pages.select(*(F.col(name).alias(f"id{i}") for i, name in enumerate(id_cols)), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([main_text(page, tree) for page in texts(batch.column("html"))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "text"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("text", T.StringType())])
    found = rows.mapInArrow(extract, schema)
    return found.select(
        *(F.col(f"id{i}").alias(name) for i, name in enumerate(id_cols)), "text", F.length("text").cast("long").alias("n_chars")
    )
