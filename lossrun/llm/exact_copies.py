"""Exact copies of texts, with the most frequent ones settled before any shuffle.

Texts are compared by a digest, A-Z counting as a-z.  Each task keeps a
Misra-Gries summary, a fixed number of counters, of the digests it reads.  Their
sums name every digest that could overload one task of a shuffle; how often
these few occur and which row of each stays is counted exactly and broadcast, so
their rows are judged where they are read.  Only the other digests are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossrun.llm.tables import read_table, saved

#: A digest is heavy if it has more rows than this part of a shuffle partition.
HEAVY_PART = 1 / 4


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A-Z as a-z; a NULL text counts as empty."""
    plain = F.coalesce(text.cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.translate(plain, ascii_uppercase, ascii_lowercase), 256))


def reduce_counters(counts: Counter[bytes], size: int) -> Counter[bytes]:
    """At most ``size`` counters, each lowered by the largest count that is left out."""
    if len(counts) <= size:
        return counts
    lower = sorted(counts.values(), reverse=True)[size]
    return Counter({digest: n - lower for digest, n in counts.items() if n > lower})


def _summaries(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            counts.update(batch.column("digest").to_pylist())
            counts = reduce_counters(counts, size)
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())], names=["digest", "n"])

    return summarise


def heavy_digests(signed: DataFrame, share: int) -> DataFrame:
    """Digests of ``signed`` (digest), all those on more than one in ``share`` rows among them.

    With 2 * share counters a task undercounts a digest by at most one in
    2 * share of its rows.  So a heavy digest is left with more than that share of
    all rows, which fewer than 2 * share digests can have.
    """
    rows = signed.count()
    summed = signed.select("digest").mapInArrow(_summaries(2 * share), "digest binary, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return summed.filter(F.col("n") * 2 * share > rows).select("digest")


def copy_groups(docs: DataFrame) -> DataFrame:
    """Group size and surviving row for every row of ``docs`` (doc_id, text).

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Of equal texts the
    row with the largest doc_id stays, a NULL being the smallest; of repeated rows
    one stays.  NULL and empty texts are equal.  Other columns are ignored.
    """
    signed = saved(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")), "digests")
    best, size = F.max(F.struct("doc_id", "row")), F.count("*")
    partitions = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = F.broadcast(saved(heavy_digests(signed, round(partitions / HEAVY_PART)), "heavy"))
    winners = F.broadcast(saved(signed.join(heavy, "digest").groupBy("digest").agg(best.alias("best"), size.alias("size")), "winners"))
    same = Window.partitionBy("digest")
    others = signed.join(heavy, "digest", "left_anti").withColumns({"best": best.over(same), "size": size.over(same)})
    return signed.join(winners, "digest").unionByName(others).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger doc_id has, in all columns; of repeated rows one stays."""
    groups = saved(copy_groups(docs), "copies")
    dropped = groups.filter("NOT kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_text"))
    kept = groups.filter("kept").select(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_text"))
    # A row that stays although its doc_id and text are among the dropped ones has been repeated.
    repeated = saved(kept.intersect(dropped), "repeated")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_digest(F.col("text")) == F.col("_text"))
    rest = docs.join(dropped, same, "left_anti")
    return rest if repeated.isEmpty() else rest.unionByName(docs.join(repeated, same, "left_semi").withColumn("_text", text_digest(F.col("text"))).dropDuplicates(["doc_id", "_text"]).drop("_text"))


def copies_table(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the whole ``documents`` table."""
    return copy_groups(read_table(spark, root, "documents"))
