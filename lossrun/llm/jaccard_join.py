"""Documents linked by word-shingle Jaccard similarity, through a token-group matrix.

Documents that may be similar are partitioned into groups, the union of each
group's shingles is kept as a column of a token-group matrix, and a document's
overlap with that union bounds its overlap with every member.  Only groups whose
bound reaches the threshold are opened and their members compared exactly.

The groups of one task come from min-hash keys: the corpus is partitioned
``KEYS`` times by the smallest shingles under ``ROWS`` random orders, and
documents are compared wherever they share a part.  Two documents at a
similarity of exactly 0.8 miss each other in all partitions with a probability
of 5e-8, more similar ones with far less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.shingles import iter_word_hashes, mix, shingle_hashes
from lossrun.llm.tables import read_table, saved
from lossrun.operators.common import bounded_broadcast
from lossrun.operators.components import components

#: Documents link when 100 * shared shingles >= SIMILARITY * all shingles of the two.
SIMILARITY = 80
KEYS, ROWS = 32, 4
#: Distinct shingle sets compared in one task at once; larger parts are divided.
PART_SETS = 2048
#: Sets of a divided part that each division is compared with.
PIVOTS = 8
#: Similar sets that share one column of the token-group matrix.
GROUP_SETS = 16

_ORDERS = (mix(np.arange(1, KEYS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _texts(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()


def _keys(tokens: np.ndarray) -> np.ndarray:
    """``KEYS`` min-hash keys of a set; each combines ``ROWS`` minima."""
    high = (tokens >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_ORDERS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 256):
        np.minimum(low, (high[at : at + 256, None] * _ORDERS).min(axis=0), out=low)
    key = np.arange(1, KEYS + 1, dtype=np.uint64)
    for row in low.reshape(ROWS, KEYS).astype(np.uint64):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, names, keys = [], [], []
        for words in iter_word_hashes(_texts(batch.column("text"))):
            tokens = np.unique(shingle_hashes(words))
            sizes.append(len(tokens))
            names.append(np.array([(mix(tokens)).sum(), (mix(tokens ^ np.uint64(0x5851F42D4C957F2D))).sum()], np.uint64).tobytes() if len(tokens) else None)
            keys.append(_keys(tokens) if len(tokens) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_name", "keys"],
        )


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [np.unique(shingle_hashes(words)).tobytes() for words in iter_word_hashes(_texts(batch.column("text")))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tokens, pa.binary())], names=["id", "tokens"])


def link_sets(ids: list[int], sets: list[np.ndarray], similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs reaching ``similarity`` would.

    The sets are ordered by their smallest token, which similar sets mostly
    share, and cut into groups.  ``tokens`` and ``group`` are the filled cells
    of the token-group matrix.  Members already connected to a set are skipped.
    """
    order = sorted(range(len(ids)), key=lambda i: (int(sets[i][0]), len(sets[i]), ids[i]))
    width = GROUP_SETS if len(order) > 2 * GROUP_SETS else 1
    parts = [order[at : at + width] for at in range(0, len(order), width)]
    unions = [np.unique(np.concatenate([sets[i] for i in part])) if len(part) > 1 else sets[part[0]] for part in parts]
    tokens, group = np.concatenate(unions), np.repeat(np.arange(len(parts)), [len(u) for u in unions])
    by_token = np.argsort(tokens, kind="stable")
    tokens, group = tokens[by_token], group[by_token]
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in order:
        mine = sets[i]
        first, last = np.searchsorted(tokens, mine), np.searchsorted(tokens, mine, "right")
        counts = last - first
        cells = np.repeat(first - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        overlap = np.bincount(group[cells], minlength=len(parts))
        for g in np.flatnonzero(100 * overlap >= similarity * len(mine)):
            for j in parts[g]:
                other = sets[j]
                if 100 * min(len(mine), len(other)) < similarity * max(len(mine), len(other)) or find(i) == find(j):
                    continue
                shared = int(overlap[g]) if len(parts[g]) == 1 else len(np.intersect1d(mine, other, assume_unique=True))
                if 100 * shared >= similarity * (len(mine) + len(other) - shared):
                    root[find(i)] = find(j)
                    links.append((ids[i], ids[j]))
    return links


def _link_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each part; a part's rows (part, id, tokens) arrive together."""
    part, held = None, {}

    def out() -> Iterator[pa.RecordBatch]:
        if len(held) > 1 and (links := link_sets(list(held), list(held.values()))):
            a, b = zip(*links, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        for name, id_, tokens in zip(*(batch.column(c).to_pylist() for c in ("part", "id", "tokens")), strict=True):
            if name != part:
                yield from out()
                part, held = name, {}
            held[id_] = np.frombuffer(tokens, np.uint64)
    yield from out()


def _links(parts: DataFrame, sets: DataFrame) -> DataFrame:
    rows = parts.select("part", "id").join(sets, "id").select("part", "id", "tokens")
    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(_link_parts, "a long, b long")


def similar_components(docs: DataFrame, part_sets: int = PART_SETS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are compared as sets of distinct five-word shingles; A-Z count as
    a-z.  ``component_id`` is the smallest doc_id reachable over links, the
    document itself included.  A NULL or wordless text has no shingle and links
    with nothing.  Repeated rows get equal results.  A NULL doc_id can't name a component; its row names the smallest
    other one, if any.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = saved(docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_name binary, keys array<long>"), "signed")
    # Equal sets are one from here on, however many documents share them.
    names = signed.filter("set_name IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_name").agg(F.min("doc_id").alias("id"))
    keyed = signed.join(names.withColumnRenamed("set_name", "name"), F.expr("set_name = name AND doc_id = id")).dropDuplicates(["id"])
    keyed = saved(keyed.select("id", F.explode("keys").alias("key")), "keys")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(id))").alias("members"), F.min("id").alias("first")).filter("n > 1")
    # Partitions that put the same sets together need one comparison.
    shared = shared.groupBy("n", "members", "first").agg(F.min("key").alias("key"))
    parts = saved(keyed.join(shared.select("key", "n"), "key"), "parts")
    ids = parts.select("id").distinct()
    # These ids grow with the documents, so they are never broadcast.
    sets = saved(docs.join(ids.hint("merge"), F.col("doc_id") == F.col("id")).dropDuplicates(["id"]).select("id", "text").mapInArrow(_token_sets, "id long, tokens binary"), "sets")

    cuts = F.ceil(F.col("n") / part_sets).cast("int")
    cut = F.pmod(F.xxhash64("id"), cuts)
    pivot = (F.col("n") > part_sets) & (F.pmod(F.xxhash64("key", "id"), F.col("n")) < PIVOTS)
    spread = parts.withColumn("cut", F.explode(F.when(pivot, F.sequence(F.lit(0), cuts - 1)).otherwise(F.array(cut.cast("int")))))
    found = saved(_links(spread.withColumn("part", F.xxhash64("key", "cut")), sets), "found")
    tied = saved(components(found), "tied")

    large = parts.filter(F.col("n") > part_sets)
    if not large.isEmpty():
        found = found.union(_links(_open_rest(large, tied, part_sets), sets))
        tied = saved(components(found), "tied")
    named = names.join(tied, names["id"] == tied["node"], "left").select(F.col("set_name").alias("name"), F.coalesce("component", "id").alias("component"))
    return signed.join(named, F.col("set_name") == F.col("name"), "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _open_rest(large: DataFrame, tied: DataFrame, part_sets: int) -> DataFrame:
    """Comparisons still needed in divided parts.

    In each part, most sets are in one component by now.  The others are
    compared with all sets: both sides are cut, and each pair of cuts is a part
    of its own, so the work is (others x all), not (all x all).
    """
    at = large.join(tied, large["id"] == tied["node"], "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    sizes = at.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("total"), F.max("count").alias("most"))
    main = main.filter("most < total").withColumn("rest_cuts", F.ceil((F.col("total") - F.col("most")) * 2 / part_sets).cast("int"))
    at = at.join(main, "key").withColumn("all_cuts", F.ceil(F.col("n") * 2 / part_sets).cast("int"))
    rest = at.filter("component != main").withColumn("i", F.pmod(F.xxhash64("id"), "rest_cuts")).withColumn("j", F.explode(F.expr("sequence(0, all_cuts - 1)")))
    every = at.withColumn("j", F.pmod(F.xxhash64("id"), "all_cuts")).withColumn("i", F.explode(F.expr("sequence(0, rest_cuts - 1)")))
    return rest.select("key", "id", "i", "j").unionByName(every.select("key", "id", "i", "j")).select(F.xxhash64("key", F.col("i").cast("int"), F.col("j").cast("int"), F.lit("rest")).alias("part"), "id").distinct()


def jaccard_components_table(spark: SparkSession, root: str) -> DataFrame:
    """Similarity components of the whole ``documents`` table."""
    return similar_components(read_table(spark, root, "documents"))


def one_per_component(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their component: one document of each similar group.

    Of repeated rows one stays.  Different texts under one doc_id stay unless each of them
    is similar to a document with a smaller one.  Rows with a NULL doc_id stay.
    """
    found = saved(similar_components(docs), "components")
    others = bounded_broadcast(found.groupBy(F.col("doc_id").alias("_id")).agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("_other")).filter("_other").select("_id"))
    docs = docs.join(others, F.col("doc_id") == F.col("_id"), "left_anti")
    repeated = saved(found.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).count().filter("count > 1").select("_id"), "repeated")
    if repeated.isEmpty():
        return docs
    again = F.col("doc_id") == F.col("_id")
    return docs.join(repeated, again, "left_anti").unionByName(docs.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
