"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed.  A byte is coded in the longest known context
that has seen it; each shorter context tried costs an escape, whose probability
follows from the number of different bytes seen there (method C).  The counts
are frozen after training, so every (context, byte) pair has a fixed code length
and a text's exact code length is a sum of table values.  The language that
codes a text in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossrun.llm.tables import read_table

ORDER = 3
#: Training sample: this many texts of each language, none longer than this many bytes.
TRAINING_TEXTS, TRAINING_BYTES = 400, 65_536
#: Training texts are ranked within this many slices of the input first.
RANKED_SLICES = 256
#: A text that costs more bits a byte than uncoded bytes do is in no learned language.
UNCODED_BITS = 8.0
UNDETERMINED = "und"
#: Texts are scored in blocks of this many bytes.
BLOCK_BYTES = 1 << 18

_START = b"\n" * ORDER


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """Each byte from position ``ORDER`` on with the ``order`` bytes before it, as one number."""
    out = np.zeros(len(data) - ORDER, np.uint32)
    for back in range(order, -1, -1):
        out = (out << np.uint32(8)) | data[ORDER - back : len(data) - back]
    return out


@dataclass
class _Level:
    """Code lengths of one context length: a row per gram or context, a column per language."""

    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


class LanguageModel:
    """Frozen PPM statistics of several languages."""

    def __init__(self, texts: dict[str, list[bytes]]):
        """Learn from the training texts of each language; ``texts`` must not be empty."""
        self.languages = sorted(texts)
        joined = [np.frombuffer(_START + _START.join(texts[name]), np.uint8) for name in self.languages]
        self._levels: list[_Level] = []
        for order in range(ORDER + 1):
            counts = [np.unique(_grams(data, order), return_counts=True) for data in joined]
            grams = np.unique(np.concatenate([g for g, _ in counts]))
            above = grams >> np.uint32(8) if order else np.zeros_like(grams)
            contexts = np.unique(above)
            escape = np.zeros((len(contexts), len(joined)), np.float32)
            own = np.full((len(grams), len(joined)), -1, np.float32)
            for k, (seen, n) in enumerate(counts):
                at = np.searchsorted(contexts, seen >> np.uint32(8) if order else np.zeros_like(seen))
                total = np.bincount(at, n, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                met = kinds > 0
                escape[met, k] = np.log2((total + kinds)[met] / kinds[met])
                own[np.searchsorted(grams, seen), k] = np.log2((total + kinds)[at] / n)
            shorter = self._bits(grams, order - 1) + escape[np.searchsorted(contexts, above)]
            self._levels.append(_Level(grams, np.where(own >= 0, own, shorter).astype(np.float32), contexts, escape))

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Code length of each gram's last byte under every language."""
        if order < 0:
            return np.full((len(grams), len(self.languages)), UNCODED_BITS, np.float32)
        level = self._levels[order]
        grams = grams & np.uint32((1 << 8 * (order + 1)) - 1)
        at, known = _find(level.grams, grams)
        out = level.bits[at]
        if not known.all():
            new = grams[~known]
            context, met = _find(level.contexts, new >> np.uint32(8) if order else np.zeros_like(new))
            out[~known] = self._bits(new, order - 1) + level.escape_bits[context] * met[:, None]
        return out

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes under each language."""
        out = np.zeros((len(texts), len(self.languages)))
        at = 0
        while at < len(texts):
            if len(texts[at]) > BLOCK_BYTES:
                data = np.frombuffer(_START + texts[at], np.uint8)
                for cut in range(ORDER, len(data), BLOCK_BYTES):
                    out[at] += self._bits(_grams(data[cut - ORDER : cut + BLOCK_BYTES], ORDER), ORDER).sum(axis=0, dtype=float)
                at += 1
                continue
            end, size = at, 0
            while end < len(texts) and size + len(texts[end]) <= BLOCK_BYTES:
                size += len(texts[end])
                end += 1
            bits = self._bits(_grams(np.frombuffer(_START + _START.join(texts[at:end]) + b"\n", np.uint8), ORDER), ORDER)
            first = np.cumsum([0] + [len(t) + ORDER for t in texts[at:end]])
            for i in range(end - at):
                out[at + i] = bits[first[i] : first[i] + len(texts[at + i])].sum(axis=0, dtype=float)
            at = end
        return out


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS, text_bytes: int = TRAINING_BYTES) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (doc_id, text, lang), or None if no row can be learned from.

    Learns from at most ``texts`` texts of a language, none longer than
    ``text_bytes``, picked by a hash of the doc_id and so alike in every run.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.octet_length("text").between(1, text_bytes)).select("doc_id", "lang", "text")
    # The first ones are found per slice of the input, then among those, so that no task ranks a whole language.
    chosen = usable.select("doc_id", "lang", (F.spark_partition_id() % RANKED_SLICES).alias("slice"))
    for group in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts).drop("place")
    ids = [row.doc_id for row in chosen.select("doc_id").distinct().collect()]
    sample: dict[str, list[bytes]] = {}
    for row in usable.filter(F.col("doc_id").isin(ids)).orderBy("lang", "doc_id").collect() if ids else []:
        sample.setdefault(row.lang, []).append(row.text.encode())
    return LanguageModel(sample) if sample else None


def _scorer(shared, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds ``_lang``, ``_share`` and ``_bits`` for the texts in ``column``; a column ``_text`` is dropped."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array(model.languages)
        for batch in batches:
            texts = batch.column(column).cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()
            bits = model.code_lengths(texts)
            best = bits.argmin(axis=1) if len(texts) else np.empty(0, int)
            least = bits[np.arange(len(texts)), best]
            share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            columns = [names.take(pa.array(best)), pa.array(share), pa.array(least / np.maximum(1, [len(t) for t in texts]))]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["_text"] if column == "_text" else []).columns, *columns], names=[n for n in batch.schema.names if n != "_text"] + ["_lang", "_share", "_bits"])

    return score


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, bits_per_byte) for every row of ``docs`` (doc_id, text).

    ``score`` is the posterior probability of the predicted language, all being
    equally likely before.  A NULL text and one without a letter are ``und``
    with score 0; so is every text if there is no model.  ``bits_per_byte`` is
    the text's code length in the predicted language, NULL for ``und``.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("_text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    if model is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(_scorer(shared, "_text"), f"doc_id {id_type}, _letters boolean, _lang string, _share double, _bits double")
    return scored.select(
        "doc_id",
        F.when(F.col("_letters"), F.col("_lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("_share")).otherwise(0.0).alias("score"),
        F.when(F.col("_letters"), F.col("_bits")).alias("bits_per_byte"),
    )


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def languages_table(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = train(docs.filter(~_held_out()))
    return identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def in_known_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` written in a learned language.

    Rejects texts without a letter and texts that the best model can't code in
    fewer bits than they have.  Without a model nothing can be judged and every
    row stays.
    """
    if model is None:
        return docs
    scored = T.StructType([*docs.schema, T.StructField("_lang", T.StringType()), T.StructField("_share", T.DoubleType()), T.StructField("_bits", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    return lettered.mapInArrow(_scorer(shared, "text"), scored).filter(F.col("_bits") < UNCODED_BITS).drop("_lang", "_share", "_bits")
