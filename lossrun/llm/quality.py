"""Text quality rules with a line labeller.

Plain counts reject texts that are too short or mostly repeat themselves.  For
the rest, a linear-chain conditional random field marks each line as content or
boilerplate, and a text is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.crf import LinearChain
from lossrun.llm.shingles import located_words, mix
from lossrun.llm.tables import read_table

MIN_WORDS = 20
#: Highest share of words, in percent, that repeated word windows may cover.
MAX_REPEATED = 30
WINDOW_WORDS = 8
#: Least share of a kept text's words that stand in content lines.
MIN_CONTENT = 0.5
#: Training sample: at most this many labelled texts of at most this many bytes.
TRAINING_TEXTS, TRAINING_BYTES = 600, 32_768
#: Lines taken from one text at a time, and how many such pieces make up a training sequence.
PIECE_LINES, PIECES = 6, 5
TRAINING_STEPS = 120

_SYMBOL, _MARK, _CAPITAL, _SMALL, _DIGIT = 1, 2, 3, 4, 5
_KIND = np.zeros(256, np.uint8)
_KIND[list(b"#*$%&|<>")] = _SYMBOL
_KIND[list(b"!?~_=^{}[]\\/@+")] = _MARK
_KIND[65:91], _KIND[97:123], _KIND[48:58] = _CAPITAL, _SMALL, _DIGIT
_KIND[0xC3:0xF5] = _SMALL  # first bytes of other letters
_BLANK = b" \t\n\v\f\r"


def _measure(text: bytes) -> tuple[tuple[int, int, int, int, int], np.ndarray, np.ndarray]:
    """Base counts of a text, and the features and word counts of its lines that have a word."""
    data = np.frombuffer(text, np.uint8)
    start, words = located_words(text, fold=False)
    n = len(words)
    covered = np.zeros(n + 1, np.int64)
    if n > WINDOW_WORDS:
        window = np.zeros(n - WINDOW_WORDS + 1, np.uint64)
        for i in range(WINDOW_WORDS):
            window = window * np.uint64(0x9E3779B97F4A7C15) + words[i : n - WINDOW_WORDS + 1 + i]
        _, which, count = np.unique(mix(window), return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(count[which] > 1)
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + WINDOW_WORDS, -1)
    covered = np.cumsum(covered)[:n] > 0

    ends = np.flatnonzero(data == 10)
    lines = len(ends) + 1
    in_line = np.bincount(np.searchsorted(ends, start), minlength=lines)
    kind = _KIND[data]
    place = np.flatnonzero(kind)
    table = np.bincount(np.searchsorted(ends, place) * 6 + kind[place], minlength=6 * lines).reshape(lines, 6)
    seen: set[bytes] = set()
    again = np.zeros(lines)
    for i, line in enumerate(text.split(b"\n")):
        if in_line[i]:
            again[i] = line in seen
            seen.add(line)
    repeats = np.bincount(np.searchsorted(ends, start[covered]), minlength=lines)

    blank = int(np.isin(data, list(_BLANK)).sum()) if n else len(data)
    counts = (n, len(data) - blank - int(((data & 0xC0) == 0x80).sum()), int(table[:, _SYMBOL].sum()), int(again.sum()), int(covered.sum()))
    full = in_line > 0
    per_line, table = in_line[full], table[full]
    letters = np.maximum(1, table[:, _CAPITAL] + table[:, _SMALL])
    features = np.stack(
        [
            np.ones(len(per_line)),
            np.minimum(1, table[:, _SYMBOL] / per_line),
            np.minimum(1, table[:, _MARK] / per_line),
            table[:, _CAPITAL] / letters,
            np.minimum(1, table[:, _DIGIT] / letters),
            again[full],
            repeats[full] / per_line,
            per_line < 4,
            per_line > 12,
        ],
        axis=1,
    )
    return counts, features, per_line


def train(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, text_bytes: int = TRAINING_BYTES) -> LinearChain | None:
    """A line labeller from texts judged as a whole (labels: doc_id, quality 0 or 1).

    The lines of a good text are content, those of a bad one boilerplate.  Pieces of
    good and bad texts take turns in the training sequences, as boilerplate stands
    around and between content on a page, so the labeller learns where one turns into
    the other.  Learns from at most ``texts`` texts of each judgement, none longer than
    ``text_bytes``, picked by a hash of the doc_id.  None unless both occur.
    """
    judged = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    ids: dict[int, int] = {}
    for quality in (0, 1):
        ids |= {row.doc_id: quality for row in judged.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).collect()}
    if len({*ids.values()}) < 2:
        return None
    rows = docs.filter(F.col("doc_id").isin([*ids]) & F.octet_length("text").between(1, text_bytes)).select("doc_id", "text").orderBy("doc_id").limit(2 * texts).collect()
    pieces: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
    for row in rows:
        lines = _measure(row.text.encode())[1]
        pieces[ids[row.doc_id]].extend(lines[at : at + PIECE_LINES] for at in range(0, len(lines), PIECE_LINES))
    if not all(pieces):
        return None
    # The rarer kind is used again until all pieces of the other have had their turn.
    turns = [pieces[i % 2][i // 2 % len(pieces[i % 2])] for i in range(2 * max(map(len, pieces)))]
    items, marks = [], []
    for at in range(0, len(turns), PIECES):
        part = turns[at : at + PIECES]
        items.append(np.concatenate(part))
        marks.append(np.concatenate([np.full(len(piece), (at + i) % 2) for i, piece in enumerate(part)]))
    return LinearChain.fit(items, marks, steps=TRAINING_STEPS, rate=0.3)


def _judge(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist():
                counts, lines, words = _measure(text)
                share = 1.0
                if model is not None and counts[0]:
                    share = float((model.decode(lines) * words).sum() / words.sum())
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED * counts[0]
                rows.append((*counts, failed, not failed and share >= MIN_CONTENT, share))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()], strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"])

    return judge


def quality_verdicts(docs: DataFrame, model: LinearChain | None) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text); a NULL text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word, equal to an earlier one), n_repeat_words (words in eight-word
    windows that occur more than once), base_failed, kept and content_share, the
    share of words in content lines.  Without a model every line is content.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(
        _judge(shared),
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double",
    )


def quality_table(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts on the whole ``documents`` table, learned from the ``labels`` table."""
    docs = read_table(spark, root, "documents")
    return quality_verdicts(docs, train(docs, read_table(spark, root, "labels")))
