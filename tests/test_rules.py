"""Banding ladders, net claims and quality rules on hand-built rows."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from lossrun.functions.claims import claim_category, net_claim, policy_status, risk_score, with_scores
from lossrun.operators import aggregates, quality
from tests.fixtures import EDGE_LABELS, claims_frame


def test_labels_on_every_boundary(spark):
    rows = with_scores(claims_frame(spark)).select("claim_id", "net_claim", "claim_category", "risk_score", "policy_status")
    got = {r.claim_id: (r.net_claim, r.claim_category, r.risk_score, r.policy_status) for r in rows.collect()}
    assert got == EDGE_LABELS


def test_ladders_run_without_python(spark):
    plan = with_scores(claims_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_nan_follows_float_comparison(spark):
    df = spark.createDataFrame([(float("nan"), 0.0)], "claim_amount DOUBLE, recovery_amount DOUBLE")
    r = df.select(
        claim_category().alias("c"), risk_score().alias("r"), policy_status(net_claim()).alias("p")
    ).first()
    assert (r.c, r.r, r.p) == ("High", 5.0, "Low Risk")


def test_decimal_amounts(spark):
    df = spark.createDataFrame([(1, Decimal("2000.50"), Decimal("500.25"))], "claim_id BIGINT, claim_amount DECIMAL(12,2), recovery_amount DECIMAL(12,2)")
    r = df.select(net_claim().alias("n"), risk_score().alias("r")).first()
    assert math.isclose(r.n, 1500.25) and r.r == 5.0


def test_quality_report_on_edge_rows(spark):
    claims = claims_frame(spark)
    report = {r.rule: r.violations for r in quality.quality_report(claims).collect()}
    assert report["duplicate_policy_id"] == 2  # policy 103 and the NULL group
    assert report["negative_claim"] == 1
    assert report["negative_recovery"] == 1
    assert report["invalid_premium"] == 2
    assert report["recovery_exceeds_claim"] == 1
    assert report["invalid_status"] == 2  # 'approved' and 'Escalated'; NULL passes
    assert report["null_claim_status"] == 1
    assert report["net_claim_mismatch"] == 0
    assert len(report) == 13


def test_violating_ids_per_rule(spark):
    rows = quality.violation_rows(claims_frame(spark)).collect()
    by_rule = {}
    for r in rows:
        by_rule.setdefault(r.rule, set()).add(r.claim_id)
    assert by_rule["duplicate_policy_id"] == {3, 4}
    assert by_rule["negative_claim"] == {9}
    assert by_rule["invalid_premium"] == {6, 9}
    assert by_rule["recovery_exceeds_claim"] == {8}
    assert by_rule["invalid_status"] == {6, 10}


def test_empty_allowed_list_fails_every_row(spark):
    claims = claims_frame(spark)
    assert claims.filter(quality.invalid_status(quality.parse_allowed(" , "))).count() == claims.count()


def test_parse_allowed_trims_and_drops_blanks():
    assert quality.parse_allowed(" Approved, ,Pending ") == ["Approved", "Pending"]
    assert quality.parse_allowed(None) == ["Approved", "Pending", "Rejected"]


def test_samples_keep_smallest_ids(spark):
    s = quality.issue_samples(claims_frame(spark), n=1).collect()
    got = {r.rule: r.claim_id for r in s}
    assert got["duplicate_policy_id"] == 3
    assert got["invalid_premium"] == 6
    assert all(v == 1 for v in [sum(1 for r in s if r.rule == k) for k in got])


def test_net_mismatch_uses_stored_column(spark):
    rows = [(1, 10.0, 4.0, 6.0), (2, 10.0, 4.0, 7.0), (3, 10.0, None, 1.0), (4, 10.0, 4.0, None)]
    df = spark.createDataFrame(rows, "claim_id BIGINT, claim_amount DOUBLE, recovery_amount DOUBLE, reported_net_claim DOUBLE")
    hits = df.filter(quality.rule_predicate("net_claim_mismatch")).select("claim_id").collect()
    assert [r.claim_id for r in hits] == [2]


def test_total_premium_skips_nulls_and_empty_is_null(spark):
    claims = claims_frame(spark)
    assert aggregates.total_premium(claims).first().total_premium == 1020.0
    assert aggregates.total_premium(claims.limit(0)).first().total_premium is None


def test_sql_summary_agrees_with_dataframe_total(spark):
    claims = claims_frame(spark)
    a = {r.policy_type: r.total_net_claim for r in aggregates.net_by_type(claims).collect()}
    b = {r.policy_type: r.total_net_claim for r in aggregates.sql_summary_by_type(spark, claims).collect()}
    assert a == b
    rows = {r.policy_type: r.total_policies for r in aggregates.sql_summary_by_type(spark, claims).collect()}
    assert rows == {"Auto": 5, "Home": 3, None: 1, "Life": 1}


def test_results_survive_repartitioning(spark):
    claims = claims_frame(spark)
    a = sorted(quality.quality_report(claims).collect())
    b = sorted(quality.quality_report(claims.repartition(7, F.col("claim_id"))).collect())
    assert a == b


def test_hot_key_split_gives_the_same_rows(spark, data_dir):
    from lossrun.sources.tables import read_claims

    claims = read_claims(spark, f"{data_dir}/odd")
    cold = sorted(map(tuple, quality.duplicate_rows(claims).collect()), key=str)
    hot = sorted(map(tuple, quality.duplicate_rows(claims, hot_rows=50).collect()), key=str)
    assert cold == hot
    a = sorted(map(tuple, quality.violation_rows(claims).collect()), key=str)
    b = sorted(map(tuple, quality.violation_rows(claims, hot_rows=50).collect()), key=str)
    assert a == b
    s1 = sorted(map(tuple, quality.issue_samples(claims).collect()), key=str)
    s2 = sorted(map(tuple, quality.issue_samples(claims, hot_rows=3).collect()), key=str)
    assert s1 == s2
