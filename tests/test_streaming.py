"""Streaming jobs: results equal the batch jobs whatever the batching, across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from lossrun.functions.claims import with_scores
from lossrun.operators import quality
from lossrun.sources.tables import CLAIMS_SCHEMA
from lossrun.streaming import claims_stream as cs
from tests.fixtures import EDGE_ROWS, claim
from tests.helpers import same_rows

DAY = dt.timedelta(days=1)
T = dt.datetime(2024, 3, 1, 9, 0, 0)

# Made-up arrivals: on-time rows, a row loaded 30 days late, one without a report time, and a repeat.
EXTRA_ROWS = [
    claim(11, 103, "Auto", "c2", 700.0, 0.0, 10.0, "Approved", reported=T, loaded=T + DAY),
    claim(12, 111, "Auto", "c6", 800.0, 100.0, 10.0, "Pending", reported=T, loaded=T + 30 * DAY),
    claim(13, 112, "Home", "c7", 900.0, 0.0, 10.0, "Approved", reported=None, loaded=T + 2 * DAY),
    claim(13, 112, "Home", "c7", 900.0, 0.0, 10.0, "Approved", reported=None, loaded=T + 2 * DAY),
]


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, CLAIMS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{name}")


def test_scored_stream_survives_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/scored", f"{scratch}/ckpt"
    _land(spark, landing, "a", EDGE_ROWS[:4])
    _land(spark, landing, "b", EDGE_ROWS[4:7])
    cs.run_scored(cs.claims_source(spark, landing), out, ckpt)
    cs.run_scored(cs.claims_source(spark, landing), out, ckpt)  # restart with nothing new
    _land(spark, landing, "c", EDGE_ROWS[7:] + EXTRA_ROWS)
    cs.run_scored(cs.claims_source(spark, landing), out, ckpt)
    want = with_scores(spark.createDataFrame(EDGE_ROWS + EXTRA_ROWS, CLAIMS_SCHEMA))
    got = spark.read.parquet(out)
    assert got.columns == want.columns
    assert same_rows(got.collect(), want.collect())


def test_quality_counts_stream_equals_batch_report(spark, scratch):
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    rows = EDGE_ROWS + EXTRA_ROWS
    for i in range(0, len(rows), 3):
        _land(spark, landing, f"f{i:02d}", rows[i : i + 3])
        cs.run_quality_counts(cs.claims_source(spark, landing, files_per_batch=2), ckpt)
    got = cs.read_quality_counts(spark, ckpt)
    want = quality.quality_report(spark.createDataFrame(rows, CLAIMS_SCHEMA))
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_totals_set_late_rows_aside(spark, scratch):
    landing = f"{scratch}/landing"
    rows = EDGE_ROWS + EXTRA_ROWS
    _land(spark, landing, "a", rows[:6])
    cs.run_daily_totals(cs.claims_source(spark, landing), f"{scratch}/totals", f"{scratch}/late", f"{scratch}/ckpt")
    _land(spark, landing, "b", rows[6:])
    cs.run_daily_totals(cs.claims_source(spark, landing), f"{scratch}/totals", f"{scratch}/late", f"{scratch}/ckpt")
    totals = {(r.report_date, r.policy_type): r for r in cs.read_daily_totals(spark, f"{scratch}/totals").collect()}
    assert totals[(dt.date(2024, 1, 1), "Auto")].claim_rows == 5
    assert totals[(dt.date(2024, 3, 1), "Auto")].claim_rows == 1  # claim 12 is late
    assert totals[(dt.date(2024, 3, 1), "Auto")].total_claim_amount == 700.0
    late = cs.read_late_rows(spark, f"{scratch}/late").select("claim_id").collect()
    assert sorted(r.claim_id for r in late) == [12, 13, 13]


def test_enriched_stream_matches_batch(spark, scratch):
    from lossrun.operators import joins
    from lossrun.sources.tables import conform_tables

    claims = spark.createDataFrame(EDGE_ROWS, CLAIMS_SCHEMA)
    rates = spark.createDataFrame([("Auto", 1.1), ("Home", 0.9), ("Home", 0.95)], "policy_type STRING, rate DOUBLE")
    handlers = spark.createDataFrame([("Auto", "h1"), ("Auto", "h2")], "policy_type STRING, handler STRING")
    statuses = spark.createDataFrame([("Auto", "Approved", "ok", 1.0)], "policy_type STRING, status STRING, description STRING, amount DOUBLE")
    t = conform_tables(claims, rates, handlers, statuses)
    landing = f"{scratch}/landing"
    _land(spark, landing, "a", EDGE_ROWS[:5])
    cs.run_enriched(cs.claims_source(spark, landing), t, f"{scratch}/out", f"{scratch}/ckpt")
    _land(spark, landing, "b", EDGE_ROWS[5:])
    cs.run_enriched(cs.claims_source(spark, landing), t, f"{scratch}/out", f"{scratch}/ckpt")
    want = joins.enrich(claims, t.rates, t.handlers, t.statuses)
    got = spark.read.parquet(f"{scratch}/out")
    assert got.columns == want.columns
    assert same_rows(got.collect(), want.collect())
    assert got.filter(F.col("claim_id") == 4).count() == 2
