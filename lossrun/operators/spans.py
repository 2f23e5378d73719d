"""Unbroken spans of days from overlapping intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cover_spans(terms: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Spans of days with no, one or more of a key's intervals, from its first covered day to its last.

    ``terms`` holds intervals from ``start`` up to, not including, ``end``; one
    without a key or a day covers nothing.  Returns key, span_start, span_end (the day after
    the last) and kind: gap, single or double.

    The intervals are swept by day: starts count up, ends count down, and each change of
    the number in force begins a span.  Changes are summed per day first, so a key costs at
    most a row for each day of the calendar, however many intervals it has.
    """
    valid = terms.filter(F.col(key).isNotNull() & (F.col(start) < F.col(end)))
    change = lambda day, by: F.struct(F.col(day).alias("day"), F.lit(by).alias("by"))
    changes = valid.select(key, F.explode(F.array(change(start, 1), change(end, -1))).alias("change"))
    days = changes.groupBy(key, F.col("change.day").alias("span_start")).agg(F.sum("change.by").alias("by")).filter("by != 0")
    order = Window.partitionBy(key).orderBy("span_start")
    in_force = F.sum("by").over(order)
    kinds = days.withColumn("kind", F.when(in_force == 0, "gap").when(in_force == 1, "single").otherwise("double"))
    begun = kinds.withColumn("before", F.lag("kind").over(order)).filter("before IS NULL OR before != kind")
    return begun.withColumn("span_end", F.lead("span_start").over(order)).filter("span_end IS NOT NULL").select(key, "span_start", "span_end", "kind")
