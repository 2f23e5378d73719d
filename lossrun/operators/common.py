"""Helpers shared by the operators: checked broadcasts and summaries computed once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.session import work_folder

# Largest number of rows a side may have to be broadcast by ``bounded_broadcast``.
# Broadcast sides here are lookups or per-key summaries of a few columns, so
# 200,000 rows stay well under the default 8 GB broadcast limit.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check is one bounded job (``limit(max_rows + 1).count()``).  Beyond the
    bound the frame is returned unmarked, and Spark plans a shuffle join with
    adaptive skew splitting instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """Write a summary to the shared work folder and read it back.

    Several uses of the result then cost one pass over the data behind it.
    """
    path = work_folder(df.sparkSession, "summaries", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that a task gets from ``dealt_by``; some hundred bytes each in a task's hash tables and sorts.
ROWS_PER_TASK = 500_000


def task_count(*frames: DataFrame) -> int:
    """How many tasks should share the rows of ``frames``: more the more rows there are."""
    least = frames[0].sparkSession.sparkContext.defaultParallelism
    return max(least, -(-sum(df.count() for df in frames) // ROWS_PER_TASK))


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys``, over more tasks the more rows there are.

    Grouping, windows and joins by these keys (or these and others) then
    need no further shuffle, and a task's memory doesn't grow with the table.
    """
    return df.repartition(task_count(df), *keys)


# Keys holding more rows than this are matched by broadcast rather than by a
# shuffle join, so no task receives all the rows of a hot key.  There are at
# most (rows / HOT_KEY_ROWS) such keys.
HOT_KEY_ROWS = 1_000_000


def attach_key_summary(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    rows_col: str,
    null_safe: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join a one-row-per-key ``summary`` of ``df`` back to every row of ``df``.

    ``rows_col`` is the summary's count of ``df`` rows per key.  A summary
    within the broadcast bound is broadcast.  A larger one is split: the few
    hot keys (more than ``hot_rows`` rows) are joined by broadcast, and only
    the rows of other keys are shuffled for a sort-merge join, so no task
    ever receives a hot key's rows.  With ``null_safe`` a NULL key matches
    the summary's NULL row; otherwise rows without a key join nothing and are
    not shuffled either.
    """
    s = summary.withColumnRenamed(key, "_skey")

    def on(left: DataFrame, right: DataFrame) -> Column:
        return left[key].eqNullSafe(right["_skey"]) if null_safe else left[key] == right["_skey"]

    if s.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        small = F.broadcast(s)
        return df.join(small, on(df, small), "left").drop("_skey")
    keyed = df if null_safe else df.filter(df[key].isNotNull())
    hot = bounded_broadcast(s.filter(F.col(rows_col) > hot_rows))
    hot_part = keyed.join(hot, on(keyed, hot), "inner").drop("_skey")
    rest = keyed.join(hot, on(keyed, hot), "left_anti")
    cold = s.filter(F.col(rows_col) <= hot_rows)
    joined = hot_part.unionByName(rest.join(cold, on(rest, cold), "left").drop("_skey"))
    return joined if null_safe else joined.unionByName(df.filter(df[key].isNull()), allowMissingColumns=True)
