"""Profiles on hand-built and empty tables, checked by brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lossrun.operators import profiling
from tests.fixtures import claims_frame


def _exact_quantile(values, p):
    values = sorted(values)
    return values[math.ceil(p * len(values)) - 1] if values else None


def test_exact_quartiles_by_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1.0, 2.0, 2.0, rnd.random() * 100]), rnd.randint(-5, 5)) for _ in range(777)]
    df = spark.createDataFrame(rows, "x DOUBLE, y INT")
    got = {r.column_name: r for r in profiling.exact_quartiles(df).collect()}
    for i, name in enumerate(["x", "y"]):
        vals = [r[i] for r in rows if r[i] is not None]
        assert got[name]["count"] == len(vals)
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert got[name][col] == _exact_quantile(vals, p)


def test_exact_quartiles_of_an_all_null_column(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "x DOUBLE, y INT")
    got = {r.column_name: r for r in profiling.exact_quartiles(df).collect()}
    assert got["x"]["count"] == 0 and got["x"]["p50"] is None and got["y"]["p25"] == 1.0


def test_numeric_summary_within_rank_error(spark):
    rnd = random.Random(3)
    vals = [rnd.randint(0, 10_000) / 4 for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    r = profiling.numeric_summary(df).first()
    s = sorted(vals)
    n = len(s)
    for p, q in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
        ranks = [i + 1 for i, v in enumerate(s) if v == q]
        assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n
    assert r["count"] == n and r["min"] == s[0] and r["max"] == s[-1]
    mean = sum(vals) / n
    assert math.isclose(r.mean, mean, rel_tol=1e-9)
    assert math.isclose(r.stddev, math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1)), rel_tol=1e-9)


def test_profiles_of_an_empty_table(spark):
    empty = claims_frame(spark).limit(0)
    assert profiling.row_count(empty).first().row_count == 0
    assert {r.null_count for r in profiling.null_counts(empty).collect()} == {0}
    assert {r.distinct_count for r in profiling.distinct_counts(empty).collect()} == {0}
    assert profiling.top_values(empty).count() == 0
    stats = profiling.numeric_summary(empty).collect()
    assert all(r["count"] == 0 and r["min"] is None and r.stddev is None for r in stats)


def test_distinct_counts_compare_strings_exactly(spark):
    names = ["Ana", "ana", " Ana", "Ana ", "Ana", "Amélie", "Amélie", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    assert profiling.distinct_counts(df).first().distinct_count == 7
    assert profiling.approx_distinct_counts(df).first().approx_distinct == 7


def test_top_values_ties_by_value_then_null_last(spark):
    vals = ["b", "a", "b", "a", None, None, "c"]
    df = spark.createDataFrame([(v,) for v in vals], "policy_type STRING")
    got = [(r["rank"], r.value, r.frequency) for r in profiling.top_values(df, n=3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, None, 2)]


def test_schema_rows_and_column_profile(spark):
    df = claims_frame(spark).withColumn("net_claim", F.col("claim_amount") - F.col("recovery_amount"))
    schema = profiling.schema_rows(df).orderBy("position").collect()
    assert [(r.column_name, r.data_type) for r in schema][-3:] == [
        ("reported_at", "timestamp"),
        ("loaded_at", "timestamp"),
        ("net_claim", "double"),
    ]
    prof = {r.column_name: r for r in profiling.column_profile(df).collect()}
    assert prof["policy_id"].null_count == 2 and prof["policy_id"].distinct_count == 7
    assert prof["claim_id"].row_count == 10


def test_approx_distinct_within_tolerance(spark, data_dir):
    from lossrun.plans import profile

    df = profile.profiled_claims(spark, f"{data_dir}/sf0.01")
    exact = {r.column_name: r.distinct_count for r in profiling.distinct_counts(df).collect()}
    approx = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_counts(df).collect()}
    assert exact.keys() == approx.keys()
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, name


def test_approx_distinct_counts_empty_and_signed_zero(spark):
    df = spark.createDataFrame([(0.0, ""), (-0.0, ""), (None, None)], "x DOUBLE, s STRING")
    got = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_counts(df).collect()}
    assert got == {"x": 1, "s": 1}
    assert {r.approx_distinct for r in profiling.approx_distinct_counts(df.limit(0)).collect()} == {0}


def test_quartiles_by_type_within_rank_error(spark, data_dir):
    from lossrun.plans import profile
    from lossrun.sources.tables import read_claims

    root = f"{data_dir}/odd"
    got = {r.policy_type: r for r in profile.claim_quartiles_by_type(spark, root).collect()}
    values = {}
    for r in read_claims(spark, root).select("policy_type", "claim_amount").collect():
        values.setdefault(r.policy_type, [])
        if r.claim_amount is not None:
            values[r.policy_type].append(r.claim_amount)
    assert set(got) == set(values)
    for key, vals in values.items():
        s = sorted(vals)
        n = len(s)
        assert got[key].amounts == n
        for p, q in [(0.25, got[key].p25), (0.5, got[key].p50), (0.75, got[key].p75)]:
            if n == 0:
                assert q is None
                continue
            ranks = [i + 1 for i, v in enumerate(s) if v == q]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n, (key, p)


def test_numeric_summary_on_real_tables_by_brute_force(spark, data_dir):
    from lossrun.plans import profile

    root = f"{data_dir}/odd"
    got = {r.column_name: r for r in profile.numeric_summary(spark, root).collect()}
    rows = profile.profiled_claims(spark, root).collect()
    assert list(got) == ["claim_id", "policy_id", "claim_amount", "recovery_amount", "premium", "reported_net_claim", "net_claim"]
    for name, stats in got.items():
        vals = sorted(float(r[name]) for r in rows if r[name] is not None)
        n = len(vals)
        assert stats["count"] == n and stats["min"] == vals[0] and stats["max"] == vals[-1]
        mean = math.fsum(vals) / n
        assert math.isclose(stats.mean, mean, rel_tol=1e-9)
        var = math.fsum((v - mean) ** 2 for v in vals) / (n - 1)
        assert math.isclose(stats.stddev, math.sqrt(var), rel_tol=1e-9)
        for p, q in [(0.25, stats.p25), (0.5, stats.p50), (0.75, stats.p75)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n, (name, p)


def test_exact_quartiles_on_real_tables(spark, data_dir):
    from lossrun.plans import profile

    df = profile.profiled_claims(spark, f"{data_dir}/sf0.001")
    rows = df.collect()
    for found in profiling.exact_quartiles(df).collect():
        values = [r[found.column_name] for r in rows if r[found.column_name] is not None]
        assert found["count"] == len(values)
        assert (found.p25, found.p50, found.p75) == tuple(_exact_quantile(values, p) for p in (0.25, 0.5, 0.75))


def test_profiles_accept_awkward_column_names(spark):
    df = spark.createDataFrame([(1.0, 2), (3.0, None), (None, 5)], "`amount.total` DOUBLE, `claim count` INT")
    q = {r.column_name: r for r in profiling.exact_quartiles(df).collect()}
    assert q["amount.total"].p50 == 1.0 and q["claim count"]["count"] == 2
    assert {r.column_name for r in profiling.null_counts(df).collect()} == {"amount.total", "claim count"}
    assert {r.column_name: r.distinct_count for r in profiling.distinct_counts(df).collect()} == {"amount.total": 2, "claim count": 2}
    assert len(profiling.numeric_summary(df).collect()) == 2


@pytest.mark.parametrize("bins", [2, 4096])
def test_exact_quartiles_equal_a_full_sort(spark, monkeypatch, bins):
    """Ties, NULLs, NaN, infinities and the widest range, with every pass narrowing to one value."""
    monkeypatch.setattr(profiling, "RANKED_VALUES", 0)
    monkeypatch.setattr(profiling, "BINS", bins)
    rnd = random.Random(2)
    edges = [math.inf, -math.inf, math.nan] if bins > 2 else [None]
    wide = [1.7e308, -1.7e308, 1e-300, 0.0] if bins > 2 else [0.0]
    rows = [(rnd.choice([None, 7.0, 7.0, 7.5, rnd.random()]), rnd.choice([*edges, *wide, 3.0]), math.nan, rnd.randint(0, 40)) for _ in range(1200)]
    df = spark.createDataFrame(rows, "x DOUBLE, y DOUBLE, z DOUBLE, k INT").repartition(6)
    for i, row in enumerate(profiling.exact_quartiles(df).collect()):
        values = sorted((float(r[i]) for r in rows if r[i] is not None), key=lambda v: (math.isnan(v), v))
        want = [values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75)]
        assert row["count"] == len(values)
        assert all(a == b or (math.isnan(a) and math.isnan(b)) for a, b in zip(row[2:], want, strict=True)), row


def test_distinct_counts_of_integers_by_bitmaps(spark):
    near = [rnd for rnd in range(-40_000, 40_000, 7)] * 2
    rows = [(v, 2**40 * (v % 97), None, str(v % 13), v) for v in near] + [(None, None, None, None, -(2**63)), (0, 2**62, None, "", 2**63 - 1)]
    df = spark.createDataFrame(rows, "near BIGINT, far BIGINT, none INT, word STRING, `odd.name` BIGINT")
    assert profiling._dense_integers(df) == ["near"]
    want = {name: len({r[i] for r in rows} - {None}) for i, name in enumerate(df.columns)}
    counts = profiling.distinct_counts(df)
    assert {r.column_name: r.distinct_count for r in counts.collect()} == want
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {r.column_name: r.distinct_count for r in profiling.column_profile(df).collect()} == want
