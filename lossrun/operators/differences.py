"""Differences between two deliveries of one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.operators.common import bounded_broadcast, computed_once

#: Rows that one bucket should hold, and the most buckets there are.
BUCKET_ROWS, MOST_BUCKETS = 64, 1 << 20


def _digest(columns: list[str], seed: int) -> Column:
    """Hash of a row; a NULL differs from every value and from a NULL elsewhere."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])


def delivery_differences(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """Rows of ``later`` that are new, missing or changed against ``earlier``: key, change, changed_columns.

    Both have the same columns; rows with equal ``key`` are copies and count once, and
    rows without a key are left out.  change is added, removed or changed;
    changed_columns lists the columns that differ, in alphabetical order.

    Keys are dealt to buckets, and each bucket's rows are summed up in two 64-bit
    hashes.  Whole rows are read only where these differ, so equal deliveries
    are told by their hashes alone.
    """
    columns = sorted(set(earlier.columns) - {key})
    rows = max(earlier.count(), later.count())
    buckets = min(MOST_BUCKETS, rows // BUCKET_ROWS + 1)
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def sums(delivery: DataFrame) -> DataFrame:
        once = delivery.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(_digest(columns, 1)).alias("a"), F.min(_digest(columns, 2)).alias("b"))
        return once.groupBy(bucket.alias("bucket")).agg(F.expr(f"bit_xor(xxhash64(`{key}`, a))").alias("a"), F.expr(f"bit_xor(xxhash64(`{key}`, b))").alias("b"))

    old, new = sums(earlier).alias("old"), sums(later).alias("new")
    unequal = ~(F.col("old.a").eqNullSafe(F.col("new.a")) & F.col("old.b").eqNullSafe(F.col("new.b")))
    opened = computed_once(old.join(new, "bucket", "full").filter(unequal).select("bucket"), "unequal-buckets")
    if opened.isEmpty():
        return earlier.limit(0).select(key, F.lit("").alias("change"), F.array().cast("array<string>").alias("changed_columns"))
    opened = bounded_broadcast(opened, MOST_BUCKETS)

    def detail(delivery: DataFrame, name: str) -> DataFrame:
        inside = delivery.filter(F.col(key).isNotNull()).withColumn("_bucket", bucket).join(opened, F.col("_bucket") == F.col("bucket"), "left_semi")
        return inside.dropDuplicates([key]).select(key, F.struct(*[F.col(f"`{c}`") for c in columns]).alias(name))

    both = detail(earlier, "_old").join(detail(later, "_new"), key, "full")
    unlike = [F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    changed = F.when(change == "changed", F.array_compact(F.array(*unlike))).otherwise(F.array().cast("array<string>"))
    return both.select(key, change.alias("change"), changed.alias("changed_columns")).filter("change != 'changed' OR size(changed_columns) > 0")
