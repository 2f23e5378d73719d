"""Invariants that tie the jobs to each other on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from lossrun.plans import basic, joins, quality, windows
from lossrun.sources.tables import read_claims, read_lookup


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_report_counts_match_row_queries(spark, root):
    report = {r.rule: r.violations for r in quality.report(spark, root).collect()}
    assert report["negative_claim"] == quality.negative_claims(spark, root).count()
    assert report["negative_recovery"] == quality.negative_recoveries(spark, root).count()
    assert report["invalid_premium"] == quality.invalid_premiums(spark, root).count()
    assert report["recovery_exceeds_claim"] == quality.recovery_exceeds_claim(spark, root).count()
    assert report["net_claim_mismatch"] == quality.net_mismatches(spark, root).count()
    assert report["invalid_status"] == quality.status_domain(spark, root).count()
    assert report["duplicate_policy_id"] == quality.duplicate_keys(spark, root).count()
    per_rule = {r.rule: r["count"] for r in quality.violation_rows(spark, root).groupBy("rule").count().collect()}
    for rule, n in report.items():
        if rule != "duplicate_policy_id":
            assert per_rule.get(rule, 0) == n, rule
    assert per_rule["duplicate_policy_id"] == quality.duplicate_rows(spark, root).count()


def test_left_join_is_inner_plus_unrated(spark, root):
    assert joins.left(spark, root).count() == joins.inner(spark, root).count() + basic.unrated_claims(spark, root).count()


def test_totals_agree_across_jobs(spark, root):
    a = {r.policy_type: r.total_net_claim for r in basic.net_by_type(spark, root).collect()}
    b = {r.policy_type: r.total_net_claim for r in basic.summary_by_type_sql(spark, root).collect()}
    c = {r.policy_type: r.total_net_claim for r in basic.type_summary(spark, root).collect()}
    assert a.keys() == b.keys() == c.keys()
    for k in a:
        assert math.isclose(a[k], b[k]) and math.isclose(a[k], c[k])


def test_band_mix_covers_every_row(spark, root):
    total = basic.band_mix_by_type(spark, root).agg(F.sum("claim_rows")).first()[0]
    assert total == read_claims(spark, root).count()


def test_status_pivot_cells_sum_to_amounts(spark, root):
    piv = basic.status_pivot(spark, root)
    cells = piv.select(sum(F.col(f"`{c}`") for c in piv.columns[1:]).alias("s")).agg(F.sum("s")).first()[0]
    total = read_lookup(spark, root, "claim_statuses").agg(F.sum("amount")).first()[0]
    assert math.isclose(cells, total)


def test_window_partition_totals_agree(spark, root):
    w = windows.window_metrics(spark, root)
    psum = windows.partition_sum(spark, root)
    joined = w.join(psum.withColumnRenamed("running_sum", "ps"), ["claim_id", "policy_type", "claim_amount"])
    bad = joined.filter(~F.col("partition_sum").eqNullSafe(F.col("ps")) & (F.abs(F.col("partition_sum") - F.col("ps")) > 1e-6))
    assert bad.count() == 0
    last = w.groupBy("policy_type").agg(F.max("row_num").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert last.filter(F.col("n") != F.col("rows")).count() == 0


def test_rule_filters_reach_the_scan(spark, root):
    plan = quality.negative_claims(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(claim_amount), LessThan(claim_amount,0.0)]" in plan


def test_window_jobs_never_window_by_type_alone(spark, root):
    """No window runs over a whole policy type."""
    import re

    for job in (windows.window_metrics, windows.row_number, windows.average, windows.partition_sum):
        df = job(spark, root)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"windowspecdefinition\(policy_type#", plan), job.__name__
        assert "_wrange" in plan or "HashAggregate" in plan


def test_row_rules_take_one_scan(spark, root):
    plan = quality.by_type(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    report = quality.report(spark, root)._jdf.queryExecution().executedPlan().toString()
    # The duplicate-group count adds one scan that reads policy_id alone.
    assert report.count("FileScan parquet") == 2
    assert "FileScan parquet [policy_id" in report
