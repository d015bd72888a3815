"""Main text of web pages: the article without menus, notices, adverts and other side matter.

A page is cut into a flat row of text blocks. Each block is described by its own number of words and
share of linked words, by those of the blocks before and after it, and by the kind of element it
stands in. A decision tree, trained on a small table of labelled blocks, tells which ones belong to
the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenloop.llm.boosted_trees import BoostedTrees, fit_trees
from screenloop.llm.staging import text_blocks

BLOCK_BYTES = 4 << 20
DEPTH = 6
#: Blocks with more words than this are all alike to the tree.
LONG = 25
#: The labelled pages are also trained on with shorter and longer blocks.
SCALES = (0.6, 1.0, 1.7)

#: Elements that begin and end a block; all others stand inside one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
#: Elements whose content isn't text of the page.
UNREAD = frozenset(
    "audio button canvas iframe math noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
#: Elements and roles that hold side matter.
SIDE_ELEMENTS = frozenset("aside dialog footer form header menu nav".split())
SIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form navigation search".split())
#: Words in the class or id of elements that hold side matter.
SIDE_NAMES = frozenset(
    """
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tabs
    header masthead footer copyright colophon
    sidebar aside widget widgets related recommended recommendations trending teaser teasers
    cookie cookies consent gdpr notice banner popup modal overlay alert disclaimer
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion
    form login signin signup search subscribe subscription newsletter
    comment comments disqus discussion reply replies respond
    share sharing social
    """.split()
)
#: Names like ``has-sidebar`` tell what stands beside an element, not what it is.
BESIDE = frozenset("has no with without".split())

#: Where a block can stand: in side matter, outside the page's article, on a page that marks no
#: article, or in the article.
PLACES = ("side", "outside", "plain", "article")
SIDE, OUTSIDE, PLAIN, ARTICLE = range(4)

#: Labelled blocks, one page to a line, in page order: place, words/linked words, and + if the block
#: is main text.
LABELLED_PAGES = """
outside 1/1, outside 1/1, outside 2/2, outside 8/0, article 9/0+, article 60/0+, article 3/0+, article 1/0+, article 120/4+, article 2/0+, outside 10/0
side 1/1, side 1/1, side 5/5, article 6/0+, article 4/1+, article 80/2+, article 5/0+, side 14/0, article 45/6+, article 6/6, article 5/5, article 7/7, side 20/3
side 3/3, outside 45/2, article 7/0+, article 3/0+, article 2/0+, article 4/0+, article 3/0+, article 30/0+, side 60/0, side 9/0, side 110/1, outside 12/1
side 30/0, article 12/0+, article 1/0+, side 2/0, article 1/0+, article 50/0+, article 6/6+, article 40/0+, outside 25/0, outside 70/3, outside 4/4
side 5/5, outside 9/0, article 5/0+, article 30/8+, article 4/0+, article 25/20+, article 8/2+, article 3/3+, article 60/12+, article 2/0+
outside 3/3, article 6/0+, article 12/3+, article 2/1+, article 1/0+
article 4/0+, article 9/4+, article 3/0+, article 11/5+, article 2/0+, article 3/3, article 4/4, article 3/3, article 5/5
article 1/0+
side 3/3, side 4/4, article 30/0+, article 3/3+, article 28/2+, article 2/0+, side 6/6, article 45/0+, article 1/0+, side 3/3, side 9/9
side 12/12, outside 5/5, article 6/0+, article 50/4+, outside 4/4, article 40/1+, article 8/0+, side 35/10, outside 18/18, outside 40/1
article 70/20+, article 5/1+, article 8/0+, article 6/0+, side 3/0
plain 1/1, plain 1/1, plain 2/2, plain 7/0+, plain 80/2+, plain 5/0+, plain 64/0+, plain 33/3+, plain 9/1, plain 1/1, plain 2/2
plain 4/4, plain 3/3, plain 6/0+, plain 25/0+, plain 12/0+, plain 4/0+, plain 18/0+, plain 40/0+, plain 6/3, plain 8/0
plain 3/3, plain 5/5, plain 9/2, plain 2/2, plain 10/0+, plain 150/5+, plain 90/0+, side 16/0, plain 6/0+, plain 75/9+, plain 7/7, plain 8/8, plain 6/6, plain 5/0
side 2/2, side 2/2, plain 5/0+, plain 35/0+, plain 28/1+, plain 3/0+, plain 55/0+, side 40/0, side 8/0, side 33/0, plain 7/0
plain 12/12, plain 6/6, plain 4/0, plain 7/7, plain 9/9, plain 5/0, plain 8/8, plain 3/0, plain 3/3
plain 8/0+, plain 45/0+, plain 20/1+, plain 61/0+
plain 4/4, plain 6/0+, plain 40/9+, plain 30/8+, plain 7/0+, plain 50/15+, plain 3/3, plain 6/0
plain 30/30, plain 9/0+, plain 44/0+, plain 25/6+, plain 38/0+, plain 20/20, plain 5/0
"""

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.DOTALL
)
_HINTS = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"\w+")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_side(element: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds side matter. An article's own header belongs to the article."""
    own = {"header"} if in_article else set()
    if element in SIDE_ELEMENTS - own or _HIDDEN.search(attributes):
        return True
    for kind, value in _HINTS.findall(attributes) if element not in ("html", "body", "main") else ():
        for word in value.strip("\"'").split():
            if kind.lower() == "role":
                if word.lower() in SIDE_ROLES:
                    return True
            else:
                names = {name.lower() for name in _NAME.findall(word)}
                if not names & BESIDE and names & (SIDE_NAMES - own):
                    return True
    return False


class _Page:
    """Blocks of one page: text, words, linked words and the place each stands in."""

    def __init__(self, html: str) -> None:
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, bool, bool]] = [("", False, False)]  # element, side matter, article
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.in_link = False
        self._read(html)
        if not any(place == ARTICLE for *_, place in self.blocks):
            self.blocks = [(*rest, PLAIN if place == OUTSIDE else place) for *rest, place in self.blocks]

    def _read(self, html: str) -> None:
        at = 0
        while tag := _TAG.search(html, at):
            self._text(html[at : tag.start()])
            at = tag.end()
            if not tag[2]:
                continue
            element, closing = tag[2].lower(), bool(tag[1])
            if element in UNREAD:
                if not closing and not tag[3].endswith("/"):
                    end = re.compile(f"</{element}\\b[^>]*>", re.IGNORECASE).search(html, at)
                    at = end.end() if end else len(html)
            elif element == "a":
                self.in_link = not closing
            elif element == "br":
                self.parts.append(" ")
            elif element in BLOCKS:
                self._finish()
                (self._close if closing else self._open)(element, tag[3])
        self._text(html[at:])
        self._finish()

    def _text(self, text: str) -> None:
        if text:
            text = unescape(text)
            self.parts.append(text)
            if self.in_link:
                self.linked.append(text)

    def _finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, side, article = self.open[-1]
            words, linked = (len(_WORD.findall(t)) for t in (text, " ".join(self.linked)))
            place = SIDE if side else ARTICLE if article else OUTSIDE
            self.blocks.append((text, words, min(words, linked), place))
        self.parts, self.linked = [], []

    def _open(self, element: str, attributes: str) -> None:
        if self.open[-1][0] == "p":  # a paragraph ends where the next block begins
            self.open.pop()
        elif element in ("li", "dt", "dd", "tr", "td", "th") and self.open[-1][0] == element:
            self.open.pop()
        _, side, article = self.open[-1]
        side = side or _is_side(element, attributes, article)
        article = article or element in ("article", "main") or bool(re.search(r"role\s*=\s*[\"']?main\b", attributes))
        if element != "hr":
            self.open.append((element, side, article))

    def _close(self, element: str, _: str) -> None:
        self.in_link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == element:
                del self.open[depth:]
                break


def _features(blocks: Sequence[tuple[float, float, int]]) -> np.ndarray:
    """Rows for the tree from (words, linked words, place) of a page's blocks."""
    own = np.array(blocks, float).reshape(-1, 3)
    density = np.column_stack([np.minimum(own[:, 0], LONG), own[:, 1] / np.maximum(own[:, 0], 1)])
    around = np.pad(density, ((1, 1), (0, 0)))
    return np.hstack([density, around[:-2], around[2:], own[:, 2:]])


def labelled_blocks(spark: SparkSession, pages: str = LABELLED_PAGES) -> DataFrame:
    """The labelled table as rows for training: features, label (1 main text, 0 other)."""
    rows = []
    for page in pages.strip().splitlines():
        blocks = [re.fullmatch(r"(\w+) (\d+)/(\d+)(\+?)", block).groups() for block in page.split(", ")]
        for scale in SCALES:
            sizes = [(int(words) * scale, int(linked) * scale, PLACES.index(place)) for place, words, linked, _ in blocks]
            rows += [(row, len(main)) for row, (*_, main) in zip(_features(sizes).tolist(), blocks)]
    return spark.createDataFrame(rows, "features array<double>, label int")


def fit_block_tree(labelled: DataFrame) -> BoostedTrees:
    """Train the decision tree on rows of :func:`labelled_blocks`."""
    return fit_trees(labelled, rounds=1, depth=DEPTH)


def extract_main_text(pages: DataFrame, tree: BoostedTrees, carried: Sequence[str] = ()) -> DataFrame:
    """Main text of every whole page: page_id, ``carried`` columns and ``text``, one row per input row.

    Character references are decoded, white space inside a block becomes one space, and the blocks
    are joined by a line break in page order. NULL and empty pages, and pages without main text,
    give an empty text; repeated rows are each treated alike, and other columns are ignored.
    """
    model = pages.sparkSession.sparkContext.broadcast(tree)
    names = ["page_id", *carried]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, "html", BLOCK_BYTES):
                blocks = [_Page(html.decode()).blocks for html in texts]
                features = np.vstack([_features([block[1:] for block in page]) for page in blocks])
                main = iter((model.value.margin(features) > 0).tolist())
                found = ["\n".join([block[0] for block in page if next(main)]) for page in blocks]
                columns = [batch.column(c).slice(first, len(texts)) for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.string())], [*names, "text"])

    read = pages.select(*dict.fromkeys([*names, "html"]))
    return read.mapInArrow(extract, StructType([read.schema[c] for c in names]).add("text", "string"))
