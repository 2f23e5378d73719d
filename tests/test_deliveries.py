"""Jobs that count each delivered record once, on rows written out by hand."""

import datetime as dt

import duckdb
import pytest

from lossrun.plans import deliveries
from lossrun.sources.tables import CLAIMS_SCHEMA
from tests.helpers import same_rows

DAY = dt.datetime(2024, 3, 5, 12)


def _tables(spark, folder):
    claims = [
        (1, 10, "AUTO", "n", 100.0, 40.0, 1.0, "Approved", None, DAY, DAY + dt.timedelta(days=7), "north"),
        (2, 10, "AUTO", "n", 50.0, 0.0, 1.0, "Approved", None, DAY, DAY + dt.timedelta(days=7, seconds=1), None),
        (3, 10, "auto ", "n", None, 0.0, 1.0, "Approved", None, None, DAY, None),
        (4, 10, None, "n", 5.0, 1.0, 1.0, "Approved", None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), None),
    ]
    schema = (
        "claim_id BIGINT, policy_id BIGINT, policy_type STRING, customer_name STRING, claim_amount DOUBLE, recovery_amount DOUBLE, premium DOUBLE, "
        "claim_status STRING, reported_net_claim DOUBLE, reported_at TIMESTAMP, loaded_at TIMESTAMP, region STRING"
    )
    spark.createDataFrame(claims + claims[:2], schema).write.parquet(f"{folder}/claims.parquet")
    start = dt.date(2025, 12, 22)
    terms = [(1, 10, " Auto", start, dt.date(2026, 1, 11), 40.0), (2, 11, "PET", start, start, 9.0), (3, 12, "AUTO", start, None, 9.0)]
    spark.createDataFrame(terms + terms[:1], "term_id BIGINT, policy_id BIGINT, policy_type STRING, term_start DATE, term_end DATE, premium DOUBLE").write.parquet(f"{folder}/policy_terms.parquet")


def test_each_claim_once(spark, scratch):
    _tables(spark, scratch)
    rows = deliveries.claims_once(spark, scratch).orderBy("claim_id").collect()
    assert [(r.claim_id, r.region) for r in rows] == [(1, "north"), (2, None), (3, None), (4, None)]


def test_late_claims(spark, scratch):
    _tables(spark, scratch)
    march = dt.date(2024, 3, 1)
    assert {tuple(r) for r in deliveries.late_claims(spark, scratch).collect()} == {
        ("AUTO", march, 2, 1, 0.5, 50.0),
        ("auto ", None, 1, None, None, None),
        (None, dt.date(2026, 1, 1), 1, 0, 0.0, 0.0),
    }


def test_loss_ratio(spark, scratch):
    _tables(spark, scratch)
    assert {tuple(r) for r in deliveries.loss_ratio(spark, scratch).collect()} == {("AUTO", 110.0, 20.0, 5.5), ("PET", 0.0, 0.0, None), (None, 0.0, 0.0, None)}


def _terms(spark, folder, rows):
    spark.createDataFrame(rows, "term_id BIGINT, policy_id BIGINT, policy_type STRING, term_start DATE, term_end DATE, premium DOUBLE").write.mode("overwrite").parquet(f"{folder}/policy_terms.parquet")


def test_cover_on_the_days_of_a_term(spark, scratch):
    _tables(spark, scratch)
    reported, later = DAY.date(), dt.date(2025, 1, 1)
    day = dt.timedelta(days=1)
    _terms(
        spark,
        scratch,
        [
            (1, 10, None, reported, reported + day, 1.0),
            (2, 10, None, reported, later, 1.0),
            (3, 10, None, reported - day, later, 1.0),
            (4, 10, None, reported + day, later, 1.0),
            (5, 10, None, reported - day, reported, 1.0),
            (6, None, None, reported, later, 1.0),
            (7, 10, None, None, later, 1.0),
        ],
    )
    rows = deliveries.cover_check(spark, scratch).orderBy("claim_id").collect()
    assert [(r.claim_id, r.term_id, r.term_start, r.covered) for r in rows] == [(1, 2, reported, True), (2, 2, reported, True), (3, None, None, None), (4, None, None, False)]


# Made-up holder names for the test.
def _named(spark, folder, names):
    claims = [(i, i % 2, "auto ", name, 10.0 * i, 1.0, 5.0, " approved ", 10.0 * i - 1, DAY, DAY) for i, name in enumerate(names, 1)]
    claims.append((99, None, None, None, None, None, None, None, None, None, DAY))
    spark.createDataFrame(claims * 2, CLAIMS_SCHEMA).write.parquet(f"{folder}/claims.parquet")


def test_holders_however_written(spark, scratch):
    _named(spark, scratch, ["Zo\u00eb  Berg", " ZOE\u0308 BERG ", "  ", "Zoe Berg"])
    rows = {r.holder: tuple(r)[1:] for r in deliveries.holder_history(spark, scratch).collect()}
    assert rows == {
        "zo\u00eb berg": (2, 2, 30.0, 2.0, 28.0, 20.0, DAY, DAY),
        None: (2, 1, 30.0, 1.0, 29.0, 30.0, DAY, DAY),
        "zoe berg": (1, 1, 40.0, 1.0, 39.0, 40.0, DAY, DAY),
    }


def test_clean_load_sets_failing_claims_aside(spark, scratch):
    _named(spark, scratch, ["Zoe\u0308  Berg"])
    out = f"{scratch}/load"
    for _ in range(2):
        rows = deliveries.clean_load(spark, scratch, out).orderBy("claim_id").collect()
    clean, failing = rows
    assert (clean.policy_type, clean.claim_status, clean.customer_name, clean.net_claim) == ("AUTO", "Approved", "Zo\u00eb Berg", 9.0)
    assert clean.failed_rules == []
    assert failing.failed_rules == ["null_claim_amount", "null_claim_status", "null_policy_id", "null_policy_type", "null_premium", "null_recovery_amount"]
    assert spark.read.parquet(f"{out}/table=quarantine").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (deliveries.late_claims, deliveries.LATE_CLAIMS_SQL),
        (deliveries.loss_ratio, deliveries.LOSS_RATIO_SQL),
        (deliveries.cover_check, deliveries.COVER_CHECK_SQL),
        (deliveries.holder_history, deliveries.HOLDER_HISTORY_SQL),
        (deliveries.clean_load, deliveries.CLEAN_LOAD_SQL),
    ],
)
def test_matches_sql(spark, data_dir, folder, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("claims", "policy_terms"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{name}.parquet')")
    flat = lambda rows: [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows]
    want = con.sql(sql)
    got = job(spark, f"{data_dir}/{folder}")
    assert got.columns == want.columns
    assert same_rows(flat(got.collect()), flat(want.fetchall()))
