"""Benchmark decontamination by size-partitioned MinHash containment search.

A document leaks a benchmark item if it holds at least 80% of the item's
five-word shingles.  Shingles of no item can't change that share, so documents
are first reduced to their benchmark shingles with a bit filter, which brings a
long document down to the size of the items inside it.  Reduced documents are
partitioned by size; for each partition and item size, the containment threshold
gives the least possible Jaccard similarity, and from it the widest MinHash bands
that still miss a leak with a probability of at most ``MAX_MISS``.  Where no band
can promise that, because a document holds far more than the item, shingles
themselves are the keys.  Every candidate is verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.shingles import iter_word_hashes, mix, shingle_hashes
from lossrun.llm.tables import read_table, saved
from lossrun.operators.common import bounded_broadcast

#: Percent of an item's shingles that a leaking document holds at least.
CONTAINMENT = 80
HASHES = 80
MAX_MISS = 1e-6
#: Size of the filter over benchmark shingles, a power of two; more shingles only let more of a text through.
FILTER_BITS = 1 << 26

_ORDERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def band_rows(doc_class: int, item_class: int) -> int:
    """Minima per band for documents of up to 2**doc_class benchmark shingles and items of 2**item_class or more.

    0 if no band finds a leaked item surely enough.
    """
    share, item = CONTAINMENT / 100, 2**item_class
    similarity = min(1.0, share * item / (2**doc_class + (1 - share) * item))
    return next((rows for rows in (4, 2, 1) if (1 - similarity**rows) ** (HASHES // rows) <= MAX_MISS), 0)


def _band_keys(tokens: np.ndarray, doc_class: int, rows: int) -> np.ndarray:
    low = np.array([(mix(tokens ^ order)).min() for order in _ORDERS[: HASHES // rows * rows]])
    key = np.arange(HASHES // rows, dtype=np.uint64) + np.uint64(1000 * rows + 100_000 * doc_class)
    for part in low.reshape(rows, -1):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
    return key


def _token_keys(tokens: np.ndarray, doc_class: int) -> np.ndarray:
    return mix(tokens + np.uint64(doc_class))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    texts = batch.column("text").cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()
    yield from zip(batch.column("id").to_pylist(), map(shingle_hashes, iter_word_hashes(texts)), strict=True)


def _out(rows: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        ids, tokens, keys = zip(*rows, strict=True)
        longs = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array([t.view(np.int64) for t in tokens], longs), pa.array([k.view(np.int64) for k in keys], longs)], names=["id", "tokens", "keys"])


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i, np.unique(tokens), np.empty(0, np.uint64)) for i, tokens in _rows(batch) if len(tokens)]
        yield from _out(rows, batch.column("id").type)


def _item_keys(doc_classes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keys of each item in every size partition of the documents that can hold it."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i, values in zip(batch.column("id").to_pylist(), batch.column("tokens").to_pylist(), strict=True):
                tokens = np.array(values, np.int64).view(np.uint64)
                keys = []
                for doc_class in doc_classes:
                    if 100 * 2**doc_class < CONTAINMENT * len(tokens):
                        continue
                    rows = band_rows(doc_class, int(log2(len(tokens))))
                    # So many of the item's shingles can't all be outside a leaking document.
                    spare = len(tokens) * (100 - CONTAINMENT) // 100 + 1
                    keys.append(_band_keys(tokens, doc_class, rows) if rows else _token_keys(tokens[:spare], doc_class))
                if keys:
                    out.append((i, tokens, np.unique(np.concatenate(keys))))
            yield from _out(out, batch.column("id").type)

    return keyed


def _doc_hits(shared, item_classes: list[int], least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            out = []
            for i, tokens in _rows(batch):
                slot = tokens & np.uint64(FILTER_BITS - 1)
                found = np.unique(tokens[(bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0])
                if 100 * len(found) < CONTAINMENT * least or not len(found):
                    continue
                doc_class = ceil(log2(len(found)))
                kinds = {band_rows(doc_class, k) for k in item_classes if 100 * 2**doc_class >= CONTAINMENT * 2**k}
                out.append((i, found, np.unique(np.concatenate([_band_keys(found, doc_class, r) if r else _token_keys(found, doc_class) for r in kinds]))))
            yield from _out(out, batch.column("id").type)

    return hits


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, n_shared, n_item), one row per pair.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A-Z count as a-z.
    An item of one to four words is a single shingle and found in texts of just
    those words.  NULL and wordless texts neither leak nor are leaked.  Rows with
    a NULL doc_id or item_id can't be reported and are left out.  Repeated rows
    are reported once.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.filter("item_id IS NOT NULL").select(F.col("item_id").alias("id"), F.col("text").cast("string").alias("text"))
    doc_type, item_type = (df.schema["id"].dataType.simpleString() for df in (docs, items))
    sets = saved(items.mapInArrow(_item_sets, f"id {item_type}, tokens array<long>, keys array<long>"), "items")
    classes = [row.k for row in sets.select(F.floor(F.log2(F.size("tokens"))).cast("int").alias("k")).distinct().collect()]
    least = sets.agg(F.min(F.size("tokens"))).first()[0] or 0

    # One row for each 64 bits of the filter, so its size bounds what is collected.
    slot = F.col("token").bitwiseAND(FILTER_BITS - 1)
    words = sets.select(F.explode("tokens").alias("token")).select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[[row.word for row in words]] = [row.bits for row in words]
    shared = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    found = saved(docs.mapInArrow(_doc_hits(shared, classes, least), f"id {doc_type}, tokens array<long>, keys array<long>"), "reduced")
    doc_classes = [row.c for row in found.select(F.ceil(F.log2(F.size("tokens"))).cast("int").alias("c")).distinct().collect()]
    keyed = sets.mapInArrow(_item_keys(doc_classes), f"id {item_type}, tokens array<long>, keys array<long>")
    pairs = found.select(F.col("id").alias("doc_id"), F.explode("keys").alias("key")).join(keyed.select(F.col("id").alias("item_id"), F.explode("keys").alias("key")), "key").select("doc_id", "item_id").distinct()
    whole = pairs.join(sets.select(F.col("id").alias("item_id"), F.col("tokens").alias("item")), "item_id").join(found.select(F.col("id").alias("doc_id"), F.col("tokens").alias("doc")), "doc_id")
    counted = whole.select("doc_id", "item_id", F.size(F.array_intersect("doc", "item")).cast("long").alias("n_shared"), F.size("item").cast("long").alias("n_item"))
    return counted.filter(F.col("n_shared") * 100 >= F.col("n_item") * CONTAINMENT).dropDuplicates(["doc_id", "item_id"])


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a NULL doc_id stay."""
    leaks = bounded_broadcast(saved(leaked_items(docs, items).select(F.col("doc_id").alias("_leak")).distinct(), "leaks"))
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


def leaked_items_table(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the whole ``documents`` table."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
