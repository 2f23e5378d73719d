"""Column profiles of any flat table.

Null counts, summaries and approximate counts are one aggregate over one scan,
reshaped to one row per column.  Distinct values are counted exactly (binary string
order: case, blanks and Unicode form all matter), each column by an aggregate of its own
that reads nothing else; integers are marked in bitmaps.  Exact quantiles
are found by counting values in ever narrower ranges, so no column is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossrun import presets

#: Integers are marked in bitmaps if their span has at most this many bits for each row.
BITS_A_ROW = 256
#: Bins that a range of values is divided into, and how many values are ranked in the end.
BINS, RANKED_VALUES = 512, 100_000

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return f"`{name}`"


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the integer, floating and decimal columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _stack_single_row(row_df: DataFrame, names: Sequence[str], value_name: str, value_type: str) -> DataFrame:
    """A one-row frame with a column per name -> rows of (column_name, value)."""
    return row_df.unpivot([], [F.col(_q(n)).cast(value_type).alias(n) for n in names], "column_name", value_name)


def row_count(df: DataFrame) -> DataFrame:
    """One row: row_count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def schema_rows(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column_name, data_type (lower-case type name)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    schema = "position INT, column_name STRING, data_type STRING"
    return df.sparkSession.createDataFrame(rows, schema)


def null_measures(columns: Sequence[str]) -> list[Column]:
    """Aggregates that :func:`null_rows` turns into rows."""
    return [F.count_if(F.col(_q(c)).isNull()).alias(f"null{i}") for i, c in enumerate(columns)]


def null_rows(one: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_count) from a row of :func:`null_measures`."""
    return _stack_single_row(one.select(*[F.col(f"null{i}").alias(c) for i, c in enumerate(columns)]), columns, "null_count", "bigint")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, null_count (NaN and empty strings are not NULL)."""
    return null_rows(df.agg(*null_measures(df.columns)), df.columns)


def _dense_integers(df: DataFrame) -> list[str]:
    """Integer columns whose values lie close enough together to be marked in bitmaps."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))]
    if not names:
        return []
    ends = df.agg(F.count(F.lit(1)), *[end(F.col(_q(c))).cast("decimal(20)") for c in names for end in (F.min, F.max)]).first()
    return [c for i, c in enumerate(names) if ends[2 * i + 1] is not None and ends[2 * i + 2] - ends[2 * i + 1] <= BITS_A_ROW * ends[0]]


def distinct_counts(df: DataFrame) -> DataFrame:
    """One row per column: column_name, distinct_count of non-NULL values, exact.

    A plain aggregate of all columns together would copy every row once per column.
    """
    dense, counts = _dense_integers(df), []
    for name in df.columns:
        column = F.col(_q(name))
        if name in dense:
            value = column.cast("bigint")
            marks = df.filter(column.isNotNull()).groupBy(F.bitmap_bucket_number(value)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
            found = marks.agg(F.coalesce(F.sum(F.bitmap_count("bits")), F.lit(0)).alias("distinct_count"))
        else:
            found = df.agg(F.count_distinct(column).alias("distinct_count"))
        counts.append(found.select(F.lit(name).alias("column_name"), F.col("distinct_count").cast("bigint")))
    return reduce(DataFrame.unionAll, counts)


def _sketch_key(df: DataFrame, name: str):
    """A value that identifies ``name``'s value exactly and that HLL sketches accept.

    Integers and timestamps become BIGINT; everything else becomes a string
    with a one-character prefix (sketches skip empty strings), doubles with
    -0.0 folded into 0.0 so equal numbers stay equal.
    """
    c = F.col(_q(name))
    t = df.schema[name].dataType
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint")
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(t, (T.FloatType, T.DoubleType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return F.concat(F.lit("v"), c.cast("string"))


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One row per column: column_name, approx_distinct (HLL sketches, relative error about 0.4%).

    Each column feeds one mergeable sketch (``hll_sketch_agg``) held as a
    compact binary buffer, so all columns fit in one aggregate over one scan.
    """
    agg = df.agg(
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(df, c), lg_config_k)), F.lit(0)).alias(c)
            for c in df.columns
        ]
    )
    return _stack_single_row(agg, df.columns, "approx_distinct", "bigint")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, data_type, row_count, null_count, distinct_count."""
    both = null_counts(df).join(distinct_counts(df), "column_name").join(F.broadcast(schema_rows(df)), "column_name").crossJoin(row_count(df))
    return both.select("position", "column_name", "data_type", "row_count", "null_count", "distinct_count")


def numeric_measures(cols: Sequence[str], accuracy: int = 10_000) -> list[Column]:
    """Aggregates that :func:`numeric_rows` turns into rows."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(_q(c)).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.min(v).alias(f"mn{i}"),
            F.percentile_approx(v, list(presets.QUARTILES), accuracy).alias(f"q{i}"),
            F.max(v).alias(f"mx{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
        ]
    return aggs


def numeric_summary(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row per numeric column: count, min, p25, p50, p75, max, mean, stddev.

    Quartiles are approximate (``percentile_approx``: rank error at most
    n / accuracy); the other statistics are exact up to float rounding.  All
    statistics are computed in one aggregate, with no per-column row copies.
    """
    cols = numeric_columns(df)
    schema = (
        "column_name STRING, count BIGINT, min DOUBLE, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE, "
        "max DOUBLE, mean DOUBLE, stddev DOUBLE"
    )
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    return numeric_rows(df.agg(*numeric_measures(cols, accuracy)), cols)


def numeric_rows(one: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per numeric column from a row of :func:`numeric_measures`."""
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").cast("bigint").alias("count"),
            F.col(f"mn{i}").alias("min"),
            F.col(f"q{i}")[0].alias("p25"),
            F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"),
            F.col(f"mx{i}").alias("max"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.inline(F.array(*structs)))


def _narrowed(values: DataFrame, ranges: set[tuple[str, float, float]]) -> dict[tuple[str, float, float], list[Row]]:
    """Count, smallest and largest value in each bin of every range (column_name, low, high), by bin."""
    known = values.sparkSession.createDataFrame([*ranges], "name STRING, low DOUBLE, high DOUBLE")
    inside = values.join(F.broadcast(known), (F.col("column_name") == F.col("name")) & F.col("value").between(F.col("low"), F.col("high")))
    # Halves keep the width of the widest range finite.
    part = (F.col("value") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
    bins = inside.groupBy("name", "low", "high", F.least(F.floor(part * BINS), F.lit(BINS - 1)).alias("bin"))
    found: dict[tuple[str, float, float], list[Row]] = {}
    for row in bins.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("least"), F.max("value").alias("most")).collect():
        found.setdefault((row.name, row.low, row.high), []).append(row)
    return {key: sorted(rows, key=lambda r: r.least) for key, rows in found.items()}


def _ranked(values: DataFrame, searched: dict[tuple[str, int], tuple[float, float, int]]) -> dict[tuple[str, int], float]:
    """The value at a rank within each (low, high, rank), by sorting what lies between."""
    rows = [(name, i, *search) for (name, i), search in searched.items()]
    known = values.sparkSession.createDataFrame(rows, "name STRING, i INT, low DOUBLE, high DOUBLE, place BIGINT")
    inside = values.join(F.broadcast(known), (F.col("column_name") == F.col("name")) & F.col("value").between(F.col("low"), F.col("high")))
    upto = F.sum("n").over(Window.partitionBy("name", "i").orderBy("value"))
    counted = inside.groupBy("name", "i", "place", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", upto)
    return {(r.name, r.i): r.value for r in counted.filter("upto >= place").groupBy("name", "i").agg(F.min("value").alias("value")).collect()}


def exact_quartiles(df: DataFrame, fractions: Sequence[float] = presets.QUARTILES) -> DataFrame:
    """One row per numeric column: column_name, count and exact quantiles (no interpolation).

    The p-quantile is the smallest value v with at least ceil(p * n) values <= v,
    NaN being the largest.  Each pass counts the values in ``BINS`` bins of the range that
    holds a quantile and goes on with the one bin it lies in, until few enough
    values are left to rank them.  Nothing but counts reaches the driver.
    """
    cols = numeric_columns(df)
    names = [f"p{int(round(p * 100))}" for p in fractions]
    values = df.select(*[F.col(_q(c)).cast("double").alias(c) for c in cols]).unpivot([], [F.col(_q(c)) for c in cols], "column_name", "value").filter("value IS NOT NULL") if cols else None
    answers: dict[tuple[str, int], float] = {}
    searched: dict[tuple[str, int], tuple[float, float, int]] = {}
    counts = dict.fromkeys(cols, 0)
    infinite, value = F.lit(float("inf")), F.col("value")
    finite = F.when(F.abs("value") < infinite, value)
    ends = [F.count(value).alias("n"), F.count_if(value == -infinite).alias("lowest"), F.count(finite).alias("finite"), F.count_if(value == infinite).alias("highest"), F.min(finite).alias("low"), F.max(finite).alias("high")]
    for row in values.groupBy("column_name").agg(*ends).collect() if cols else []:
        counts[row.column_name] = row.n
        for i, p in enumerate(fractions):
            place = max(1, math.ceil(Fraction(str(p)) * row.n)) - row.lowest
            if place <= 0:
                answers[row.column_name, i] = -math.inf
            elif place > row.finite:
                answers[row.column_name, i] = math.inf if place <= row.finite + row.highest else math.nan
            else:
                searched[row.column_name, i] = (row.low, row.high, place)
    left = dict.fromkeys(searched, max(counts.values(), default=0))
    while searched and max(left[key] for key in searched) > RANKED_VALUES:
        bins = _narrowed(values, {(name, low, high) for (name, _), (low, high, _) in searched.items()})
        for key, (low, high, place) in [*searched.items()]:
            for row in bins[key[0], low, high]:
                if place <= row.n:
                    break
                place -= row.n
            searched[key], left[key] = (row.least, row.most, place), row.n
            if row.least == row.most:
                answers[key] = row.least
                del searched[key]
    answers |= _ranked(values, searched) if searched else {}
    rows = [(c, counts[c], *[answers.get((c, i)) for i in range(len(names))]) for c in cols]
    return df.sparkSession.createDataFrame(rows, ", ".join(["column_name STRING, count BIGINT", *[f"{n} DOUBLE" for n in names]]))


def top_values(
    df: DataFrame, columns: Sequence[str] = presets.TOP_VALUE_COLUMNS, n: int = presets.TOP_VALUE_COUNT
) -> DataFrame:
    """The ``n`` most frequent values of each listed column present in ``df``.

    Columns: column_name, rank, value (as string), frequency.  NULL is one
    value; ties go to the smaller value in binary string order, NULL last.
    The per-column limit is planned as a partial top-n before the shuffle.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name STRING, rank INT, value STRING, frequency BIGINT")
    long = df.select(*[F.col(_q(c)).cast("string").alias(c) for c in present]).unpivot(
        [], present, "column_name", "value"
    )
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc_nulls_last())
    return (
        freq.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("frequency").cast("bigint"))
    )


def quartiles_by_group(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per value of ``key``: number of non-NULL ``value`` and its approximate quartiles."""
    v = F.col(value).cast("double")
    return df.groupBy(key).agg(
        F.count(v).alias("amounts"), F.percentile_approx(v, list(presets.QUARTILES), accuracy).alias("_q")
    ).select(
        key,
        F.col("amounts").cast("bigint"),
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )
