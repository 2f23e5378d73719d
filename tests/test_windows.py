"""The range-partitioned window measures equal plain per-partition windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lossrun.operators.windows import ordered_metrics, top_k_per_partition, with_partition_totals

COLUMNS = ["row_num", "rank", "dense_rank", "previous_value", "next_value", "running_sum", "partition_sum", "partition_count", "partition_rows"]


def _brute(df, descending=True):
    o = F.col("amount").desc_nulls_last() if descending else F.col("amount").asc_nulls_last()
    w = Window.partitionBy("kind").orderBy(o, F.col("id"))
    peer = Window.partitionBy("kind").orderBy(o)
    whole = Window.partitionBy("kind")
    return df.select(
        "id",
        "kind",
        "amount",
        F.row_number().over(w).alias("row_num"),
        F.rank().over(peer).alias("rank"),
        F.dense_rank().over(peer).alias("dense_rank"),
        F.lag("amount").over(w).alias("previous_value"),
        F.lead("amount").over(w).alias("next_value"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running_sum"),
        F.sum("amount").over(whole).alias("partition_sum"),
        F.count("amount").over(whole).alias("partition_count"),
        F.count(F.lit(1)).over(whole).alias("partition_rows"),
    )


def _rows(df):
    out = []
    for r in df.select("id", "kind", "amount", *COLUMNS).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def _data(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(1500):
        kind = rnd.choice(["hot"] * 6 + ["a", "b", None, "", "Hot"])
        amount = rnd.choice([None, 500.0, 500.0, 1000.0, rnd.randint(-50, 3000) * 0.25])
        rows.append((i, kind, amount))
        if rnd.random() < 0.05:
            rows.append((i, kind, amount))  # an exact repeat of the row
    return spark.createDataFrame(rows, "id BIGINT, kind STRING, amount DOUBLE")


@pytest.mark.parametrize("ranges", [1, 2, 7, 50])
@pytest.mark.parametrize("descending", [True, False])
def test_ranges_match_plain_windows(spark, ranges, descending):
    df = _data(spark, ranges)
    got = ordered_metrics(df, "kind", "amount", "id", descending=descending, ranges=ranges)
    assert _rows(got) == _rows(_brute(df, descending))


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_wide_frames_keep_every_row(spark, data_dir, reuse):
    """All claims columns, more rows than a sample sees, with and without exchange reuse."""
    claims = spark.read.parquet(f"{data_dir}/sf0.1/claims.parquet").dropDuplicates(["claim_id"])
    assert claims.count() > 190_000
    order = Window.partitionBy("policy_type").orderBy(F.col("claim_amount").desc_nulls_last(), "claim_id")
    want = claims.select("claim_id", F.row_number().over(order).alias("n"), F.lag("claim_amount").over(order).alias("before"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = ordered_metrics(claims, "policy_type", "claim_amount", "claim_id", ranges=16)
        same = got.join(want, "claim_id").filter((F.col("row_num") == F.col("n")) & F.col("before").eqNullSafe(F.col("previous_value")))
        assert same.count() == got.count() == claims.count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_all_null_partition(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "y", 5.0)], "id BIGINT, kind STRING, amount DOUBLE")
    got = {r.id: r for r in ordered_metrics(df, "kind", "amount", "id", ranges=3).collect()}
    assert got[1].running_sum is None and got[2].partition_sum is None
    assert got[2].rank == 1 and got[2].dense_rank == 1 and got[2].row_num == 2


def test_empty_input(spark):
    df = spark.createDataFrame([], "id BIGINT, kind STRING, amount DOUBLE")
    assert ordered_metrics(df, "kind", "amount", "id").count() == 0
    assert ordered_metrics(df, "kind", "amount", "id").count() == 0


def test_partition_totals_null_safe(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, None, 4.0), (3, "a", 1.0)], "id BIGINT, kind STRING, amount DOUBLE")
    safe = {r.id: r.partition_avg for r in with_partition_totals(df, "kind", "amount").collect()}
    plain = {r.id: r.partition_avg for r in with_partition_totals(df, "kind", "amount", null_safe=False).collect()}
    assert safe == {1: 3.0, 2: 3.0, 3: 1.0}
    assert plain == {1: None, 2: None, 3: 1.0}


def test_top_k_plans_partial_limit(spark):
    df = _data(spark, 3)
    top = top_k_per_partition(df, "kind", "amount", "id", 3)
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
    counts = {r.kind: r["count"] for r in top.groupBy("kind").count().collect()}
    assert all(v == 3 for v in counts.values())


def test_offsets_join_keeps_the_rows_in_place(spark):
    plan = ordered_metrics(_data(spark, 11), "kind", "amount", "id", ranges=9)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_run_of_ties_over_many_ranges(spark):
    """Nearly all rows are of one type and amount, so its run of equal values spans most ranges."""
    rows = [(i, "hot", 500.0 if i % 50 else float(i)) for i in range(4000)] + [(i, "a", 1.0) for i in range(9)]
    df = spark.createDataFrame(rows, "id BIGINT, kind STRING, amount DOUBLE")
    got = ordered_metrics(df, "kind", "amount", "id", ranges=12)
    assert _rows(got) == _rows(_brute(df))


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("hot_rows", [1_000_000, 100])
def test_partition_totals_without_broadcast(spark, null_safe, hot_rows):
    df = _data(spark, 5)
    want = sorted(with_partition_totals(df, "kind", "amount", null_safe).collect(), key=str)
    split = with_partition_totals(df, "kind", "amount", null_safe, max_broadcast_rows=1, hot_rows=hot_rows)
    assert sorted(split.collect(), key=str) == want


def test_default_ranges_survive_adaptive_coalescing(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = _data(spark, 21)
        got = ordered_metrics(df, "kind", "amount", "id")
        assert _rows(got) == _rows(_brute(df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
