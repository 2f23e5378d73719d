"""Window measures over partitions that may be few and very large.

Claims are windowed by policy type: a handful of partitions, one of which
may hold a third of all rows.  A plain ``Window.partitionBy(type)`` runs each
type in a single task, so its cost grows with the largest type, not with the
cluster.  :func:`ordered_metrics` keeps every task bounded instead:

1. Spark's range partitioning on (partition key, order key, tie key) cuts the
   rows into ranges of similar size; a hot type, and even a hot run of equal
   amounts, spreads over many of them.
2. Window functions run per (range, partition key) and give local row
   numbers, ranks, neighbours and running sums.  These rows are written once,
   with the number of their range, so later steps all see the same ranges.
3. A small table with one row per (range, partition key) carries counts,
   sums, first and last values; windows over it give each range's offsets.
   It has at most ranges + distinct keys rows.
4. Joining the offsets to the written rows turns local measures into
   partition-wide ones; the offsets are broadcast, the rows stay in place.

Measures that need no order (partition totals and means) are a two-phase
aggregate joined back with a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossrun.operators.common import HOT_KEY_ROWS, MAX_BROADCAST_ROWS, attach_key_summary, bounded_broadcast, computed_once

_B, _PN, _PK = "_wrange", "_wkey_null", "_wkey"
_SEG = [_B, _PN, _PK]


def _order(col: Column, descending: bool) -> Column:
    return col.desc_nulls_last() if descending else col.asc_nulls_last()


def ordered_metrics(
    df: DataFrame,
    partition: str,
    order: str,
    tie: str,
    descending: bool = True,
    sum_col: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Append window measures of ``order`` within each value of ``partition``.

    Rows are ordered by ``order`` (NULLs last) and then ``tie`` ascending.
    Added columns:

    - ``row_num``: 1-based position in that order (BIGINT, as are the ranks);
    - ``rank``: 1 + rows with a strictly earlier ``order`` value (``tie`` never
      breaks ties; NULLs tie with each other);
    - ``dense_rank``: 1 + distinct earlier ``order`` values;
    - ``previous_value`` / ``next_value``: ``order`` of the row one position
      before / after, NULL at the ends;
    - ``running_sum``: sum of non-NULL ``sum_col`` (default ``order``) from the
      first row through this one, NULL while none is included;
    - ``partition_sum``, ``partition_count``: sum and count of non-NULL
      ``sum_col`` over the partition; ``partition_rows``: its row count.

    ``partition`` and ``order`` match exactly, NULL being its own partition.
    ``ranges`` fixes the number of ranges; by default it is the session's number
    of shuffle partitions, less where adaptive execution joins small ones.
    """
    p, o, t = F.col(partition), F.col(order), F.col(tie)
    s = F.col(sum_col or order).cast("double")
    o_sort = _order(o, descending)

    # 1. Ranges of similar size along the full sort order.
    keys = [p.asc_nulls_last(), o_sort, t.asc_nulls_last()]
    ranged = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    base = ranged.select("*", F.spark_partition_id().alias(_B), p.isNull().alias(_PN), F.coalesce(p.cast("string"), F.lit("")).alias(_PK))

    # 2. Local measures within (range, key), written once.
    w_rows = Window.partitionBy(*_SEG).orderBy(o_sort, t.asc_nulls_last())
    w_peer = Window.partitionBy(*_SEG).orderBy(o_sort)
    local = base.select(
        "*",
        F.row_number().over(w_rows).alias("_lrow"),
        F.rank().over(w_peer).alias("_lrank"),
        F.dense_rank().over(w_peer).alias("_ldense"),
        F.lag(o).over(w_rows).alias("_llag"),
        F.lead(o).over(w_rows).alias("_llead"),
        F.sum(s).over(w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_lrun"),
    )
    local = computed_once(local, "window-ranges")

    # 3. One row per (range, key), then offsets along the ranges of each key.
    small = local.groupBy(*_SEG).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(s).alias("_ssum"),
        F.count(s).alias("_scnt"),
        F.min_by(o, F.col("_lrow")).alias("_first"),
        F.max_by(o, F.col("_lrow")).alias("_last"),
        F.max("_ldense").alias("_dmax"),
        F.max("_lrank").alias("_lastrank"),
    )
    wk = Window.partitionBy(_PN, _PK).orderBy(_B)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    upto = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(_PN, _PK)
    step1 = small.select(
        *_SEG,
        "_n",
        "_dmax",
        "_lastrank",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_off"),
        F.sum("_ssum").over(before).alias("_sum_off"),
        F.lag("_last").over(wk).alias("_prev_last"),
        F.lag("_n").over(wk).isNotNull().alias("_has_prev"),
        F.lead("_first").over(wk).alias("_next_first"),
        F.sum("_ssum").over(whole).alias("_psum"),
        F.sum("_scnt").over(whole).alias("_pcnt"),
        F.sum("_n").over(whole).alias("_prows"),
    ).withColumn("_cont", F.col("_has_prev") & F.col("_first").eqNullSafe(F.col("_prev_last")))
    # A range's last run of equal values starts inside it unless the range is one
    # run continuing from the previous range; carry the latest start forward.
    step2 = step1.withColumn(
        "_anchor",
        F.when(~((F.col("_dmax") == 1) & F.col("_cont")), F.col("_row_off") + F.col("_lastrank")),
    ).withColumn(
        "_dense_off",
        F.coalesce(F.sum(F.col("_dmax") - F.col("_cont").cast("int")).over(before), F.lit(0)),
    )
    step3 = step2.withColumn("_last_start", F.last("_anchor", ignorenulls=True).over(upto))
    offsets = step3.select(
        *_SEG,
        "_row_off",
        "_sum_off",
        "_prev_last",
        "_has_prev",
        "_next_first",
        "_psum",
        "_pcnt",
        "_prows",
        "_cont",
        "_dense_off",
        F.lag("_last_start").over(wk).alias("_prev_start"),
        F.col("_n").alias("_bn"),
    )

    # 4. Local measures plus offsets.
    j = local.join(bounded_broadcast(computed_once(offsets, "window-offsets")), on=_SEG, how="inner")
    cont = F.col("_cont")
    out = j.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_row_off") + F.col("_lrow")).cast("bigint").alias("row_num"),
        F.when(cont & (F.col("_lrank") == 1), F.col("_prev_start"))
        .otherwise(F.col("_row_off") + F.col("_lrank"))
        .cast("bigint")
        .alias("rank"),
        (F.col("_dense_off") + F.col("_ldense") - cont.cast("int")).cast("bigint").alias("dense_rank"),
        F.when(F.col("_lrow") == 1, F.when(F.col("_has_prev"), F.col("_prev_last")))
        .otherwise(F.col("_llag"))
        .alias("previous_value"),
        F.when(F.col("_lrow") == F.col("_bn"), F.col("_next_first")).otherwise(F.col("_llead")).alias("next_value"),
        F.when(
            F.col("_sum_off").isNotNull() | F.col("_lrun").isNotNull(),
            F.coalesce(F.col("_sum_off"), F.lit(0.0)) + F.coalesce(F.col("_lrun"), F.lit(0.0)),
        ).alias("running_sum"),
        F.col("_psum").alias("partition_sum"),
        F.col("_pcnt").cast("bigint").alias("partition_count"),
        F.col("_prows").cast("bigint").alias("partition_rows"),
    )
    return out


def partition_totals(df: DataFrame, partition: str, value: str) -> DataFrame:
    """Per value of ``partition`` (NULL its own group): sum, non-NULL count, mean and rows of ``value``."""
    v = F.col(value).cast("double")
    return df.groupBy(partition).agg(
        F.sum(v).alias("partition_sum"),
        F.count(v).alias("partition_count"),
        F.avg(v).alias("partition_avg"),
        F.count(F.lit(1)).alias("partition_rows"),
    )


def with_partition_totals(
    df: DataFrame,
    partition: str,
    value: str,
    null_safe: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Append partition_sum, partition_count, partition_avg and partition_rows of ``value`` to every row.

    With ``null_safe`` rows of NULL ``partition`` get the totals of the NULL
    group; otherwise they get NULLs.  The totals have one row per key and
    are broadcast after a size check; past the bound, hot keys are still
    matched by broadcast and only other rows are shuffled.
    """
    totals = partition_totals(df, partition, value)
    return attach_key_summary(df, totals, partition, "partition_rows", null_safe, max_broadcast_rows, hot_rows)


def top_k_per_partition(df: DataFrame, partition: str, order: str, tie: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose 1-based position within ``partition`` is at most ``k``, with that position as row_num.

    Spark plans a partial per-task top-k (WindowGroupLimit) before the
    shuffle, so each task sends at most ``k`` rows per partition key.
    """
    w = Window.partitionBy(partition).orderBy(_order(F.col(order), descending), F.col(tie).asc_nulls_last())
    return df.withColumn("row_num", F.row_number().over(w)).filter(F.col("row_num") <= k)
