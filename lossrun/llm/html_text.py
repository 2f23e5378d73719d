"""Main text of web pages by a conditional random field over their text blocks.

A page is read as the sequence of its leaf blocks, the stretches of text between
block-level tags.  Each block is described by its ancestors' tags and class
names and by its text; a linear-chain conditional random field trained on
labelled pages marks the article's blocks, decoded with Viterbi.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.crf import LinearChain
from lossrun.llm.page_layouts import MARK, labelled_pages
from lossrun.llm.tables import read_table

#: Labelled pages that the extractor learns from.
TRAINING_PAGES = 400

#: Tags that end the block before them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td textarea tfoot th thead title tr ul".split()
)
#: Elements whose text is never shown as part of the page.
HIDDEN_TAGS = frozenset("noscript template title head textarea select option button svg iframe object".split())
#: Elements that hold code; text goes on after them.
CODE_TAGS = ("script", "style")
EMPTY_TAGS = frozenset(["hr"])
#: Elements whose end tag may be left out, with the start tags that close them.
CLOSED_BY = {
    "p": BLOCK_TAGS - {"button", "label"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
    "option": {"option"},
}
#: All that can stand in a head; anything else begins the body.
HEAD_TAGS = frozenset("base link meta noscript script style template title".split())

Block = tuple[frozenset[str], str, int]


class _Blocks(HTMLParser):
    """Collects (ancestor features, text, characters inside links) of every leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
        self._counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked, self._in_link, self._in_code = 0, False, False

    def _end_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.blocks.append((self._open[-1][1], text, self._linked))
            self._text, self._linked = [], 0

    def _close_element(self) -> str:
        tag = self._open.pop()[0]
        self._counts[tag] -= 1
        return tag

    def _leave_head(self) -> None:
        if self._open[-1][0] == "head":
            self._end_block()
            self._close_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._leave_head()
        if tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            self._in_link = tag == "a" or self._in_link
            self._in_code = tag in CODE_TAGS
            if tag == "br":
                self._text.append(" ")
            return
        self._end_block()
        self._in_link = False
        while tag in CLOSED_BY.get(self._open[-1][0], ()):
            self._close_element()
        if tag in EMPTY_TAGS:
            return
        _, above, hidden = self._open[-1]
        names = {f"tag {tag}"} | {f"name {w}" for key, value in attrs if key in ("class", "id", "role") and value for w in re.findall("[a-z]+", value.lower())}
        self._open.append((tag, above if names <= above else above | names, hidden or tag in HIDDEN_TAGS))
        self._counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":  # Only foreign elements can end in their start tag.
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        self._in_code = False
        if tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            return
        self._end_block()
        # An end tag closes what was left open inside its element.
        if self._counts[tag]:
            while self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._in_code and data.strip():
            self._leave_head()
        if not self._open[-1][2] and not self._in_code:
            self._text.append(data)
            self._linked += len(data) * self._in_link

    def close(self) -> None:
        super().close()
        self._end_block()


def leaf_blocks(html: str) -> list[Block]:
    """(ancestor features, text, characters inside links) of a page's text blocks, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


_TEXT_FEATURES = 6


def _text_features(text: str, linked: int) -> list[float]:
    size = len(text)
    return [1.0, linked / size if linked < size else 1.0, size < 25, size > 120, text[-1] in ".!?\"'…”»", "©" in text[:40]]


class MainText:
    """The trained extractor."""

    def __init__(self, pages: int = TRAINING_PAGES):
        """Learn from this many labelled pages."""
        sequences = [leaf_blocks(page) for page in labelled_pages(pages)]
        names = sorted({name for blocks in sequences for above, _, _ in blocks for name in above})
        self._place = {name: i for i, name in enumerate(names)}
        labels = [np.array([int(not text.startswith(MARK)) for _, text, _ in blocks]) for blocks in sequences]
        items = [self._items([(above, text.lstrip(MARK), linked) for above, text, linked in blocks]) for blocks in sequences]
        self._chain = LinearChain.fit(items, labels)

    def _items(self, blocks: list[Block]) -> np.ndarray:
        out = np.zeros((len(blocks), _TEXT_FEATURES + len(self._place)))
        for row, (above, text, linked) in zip(out, blocks, strict=True):
            row[:_TEXT_FEATURES] = _text_features(text, linked) if text else 0
            row[[_TEXT_FEATURES + self._place[name] for name in above if name in self._place]] = 1
        return out

    def extract(self, html: str) -> str:
        """The article's blocks, one a line; empty if the page has none."""
        blocks = leaf_blocks(html)
        labels = self._chain.decode(self._items(blocks))
        return "\n".join(text for (_, text, _), keep in zip(blocks, labels, strict=True) if keep)


@cache
def _trained() -> MainText:
    return MainText()


def _extractor(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = pa.array([model.extract(value.as_py() or "") for value in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return extract


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` holds the article's blocks in page order, joined by line feeds, with
    white space inside a block reduced to single spaces.  A NULL page and one
    without an article give the empty string.  ``n_chars`` counts code points.
    """
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    kinds = [f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url")]
    shared = pages.sparkSession.sparkContext.broadcast(_trained())
    return pages.mapInArrow(_extractor(shared), ", ".join([*kinds, "text string"])).withColumn("n_chars", F.length("text").cast("long"))


def main_text_table(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return main_text(read_table(spark, root, "pages"))
