"""Cover spans and delivery differences against plain versions, and dates in another time zone."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from lossrun.operators import common
from lossrun.operators.differences import delivery_differences
from lossrun.operators.spans import cover_spans
from lossrun.plans import deliveries, filling, policies
from lossrun.sources.tables import CLAIMS_SCHEMA
from tests.fixtures import claim
from tests.helpers import same_rows

FIRST = dt.date(2024, 2, 20)


def plain_spans(terms):
    """(policy, first day, day after the last, kind) by counting the terms of every single day."""
    out = set()
    for policy in {p for p, *_ in terms if p is not None}:
        own = [(a, b) for p, a, b in terms if p == policy and a and b and a < b]
        if not own:
            continue
        start, end = min(a for a, _ in own), max(b for _, b in own)
        kinds = [("gap", "single", "double")[min(2, sum(a <= start + dt.timedelta(i) < b for a, b in own))] for i in range((end - start).days)]
        begun = [i for i in range(len(kinds)) if not i or kinds[i] != kinds[i - 1]]
        out |= {(policy, start + dt.timedelta(i), start + dt.timedelta(j), kinds[i]) for i, j in zip(begun, [*begun[1:], len(kinds)], strict=True)}
    return out


def test_spans_equal_counting_day_by_day(spark):
    rnd = random.Random(6)
    day = lambda: rnd.choice([None, *[FIRST + dt.timedelta(rnd.randint(0, 60)) for _ in range(9)]])
    terms = [(rnd.choice([None, *range(25)]), day(), day()) for _ in range(150)]
    terms += [(99, FIRST, FIRST + dt.timedelta(5)), (99, FIRST + dt.timedelta(5), FIRST + dt.timedelta(9)), (98, FIRST, FIRST)]
    frame = spark.createDataFrame(terms, "p INT, a DATE, b DATE").selectExpr("*", "'x' AS kind", "1 AS day")
    rows = [tuple(r) for r in cover_spans(frame, "p", "a", "b").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_spans(terms)
    assert cover_spans(frame.limit(0), "p", "a", "b").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cover_spans_match_sql(spark, data_dir, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW policy_terms AS SELECT * FROM read_parquet('{data_dir}/{folder}/policy_terms.parquet')")
    want = sorted(con.sql(policies.COVER_SPANS_SQL).fetchall())
    assert sorted(tuple(r) for r in policies.policy_cover_spans(spark, f"{data_dir}/{folder}").collect()) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_year_exposure_matches_sql(spark, data_dir, folder):
    con = duckdb.connect()
    for name in ("claims", "policy_terms"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{name}.parquet')")
    found = policies.policy_year_exposure(spark, f"{data_dir}/{folder}").collect()
    assert same_rows(found, con.sql(policies.YEAR_EXPOSURE_SQL).fetchall())


def test_year_exposure_of_a_case_worked_by_hand(spark):
    day, at = dt.date, dt.datetime(2024, 1, 1)
    terms = [(1, 7, day(2023, 12, 30), day(2024, 1, 9), 100.0), (1, 7, day(2023, 12, 30), day(2024, 1, 9), 100.0), (2, 7, day(2024, 1, 5), day(2024, 1, 15), None), (3, 8, day(2024, 1, 5), day(2024, 1, 5), 9.0)]
    claims = [claim(1, 7, "Auto", "c", 10.1, 0.05, 1.0, "", reported=at), claim(1, 7, "Auto", "c", 10.1, 0.05, 1.0, "", reported=at), claim(2, 7, "Auto", "c", None, 1.0, 1.0, "", reported=at), claim(3, None, "Auto", "c", 2.0, 1.0, 1.0, "", reported=None, loaded=at)]
    frames = spark.createDataFrame(claims, CLAIMS_SCHEMA), spark.createDataFrame(terms, "term_id BIGINT, policy_id BIGINT, term_start DATE, term_end DATE, premium DOUBLE")
    want = [(7, 2023, 2, 20.0, 0, 0.0), (7, 2024, 14, 80.0, 2, 10.05), (None, None, 0, 0.0, 1, 1.0)]
    assert same_rows(policies.year_exposure(*frames).collect(), want)
    assert policies.year_exposure(*[f.limit(0) for f in frames]).count() == 0


@pytest.mark.parametrize("job", [policies.policy_cover_spans, policies.policy_year_exposure, deliveries.cover_check])
def test_larger_tables_are_dealt_over_more_tasks(spark, data_dir, monkeypatch, job):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 1000)
    assert job(spark, f"{data_dir}/sf0.01").rdd.getNumPartitions() >= 20


def _flat(rows):
    return [(*r[:-1], ",".join(r[-1])) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filled_claims_match_sql_and_need_no_second_run(spark, data_dir, scratch, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW claims AS SELECT * FROM read_parquet('{data_dir}/{folder}/claims.parquet')")
    found = filling.filled_claims(spark, f"{data_dir}/{folder}", scratch)
    want = con.sql(filling.FILL_MISSING_SQL).project(", ".join(found.columns)).fetchall()
    assert same_rows(_flat(found.collect()), _flat(want))
    log = spark.read.parquet(f"{scratch}/filled_values")
    assert log.count() == sum(len(r[-1]) for r in want) > 100 and log.filter("value IS NULL").isEmpty()
    again = filling.fill_missing(found.drop("filled_columns"), f"{scratch}/filled_values")
    assert again.filter("size(filled_columns) > 0").isEmpty() and spark.read.parquet(f"{scratch}/filled_values").isEmpty()


def plain_differences(old, new, names):
    old, new = {r[0]: r for r in old if r[0] is not None}, {r[0]: r for r in new if r[0] is not None}
    out = {(k, "removed", ()) for k in old.keys() - new.keys()} | {(k, "added", ()) for k in new.keys() - old.keys()}
    for k in old.keys() & new.keys():
        if old[k] != new[k]:
            out.add((k, "changed", tuple(sorted(n for n, a, b in zip(names, old[k], new[k], strict=True) if a != b))))
    return out


def test_differences_equal_comparing_all_rows(spark):
    rnd = random.Random(7)
    old = [(i, rnd.choice([None, 1.5, 2.0]), rnd.choice([None, "", "a", "A"]), None) for i in range(3000)]
    new = [r if rnd.random() < 0.97 else (r[0], *rnd.choice([(9.5, r[2], r[3]), (r[1], None, "a"), (None, r[2], r[2])])) for r in old if r[0] % 500]
    new += [(i, 1.0, "n", "n") for i in range(5000, 5040)] + [(None, 1.0, "n", "n")]
    names = ["id", "amount", "_old", "the text"]
    schema = "id BIGINT, amount DOUBLE, _old STRING, `the text` STRING"
    a, b = spark.createDataFrame(old + old[:50], schema), spark.createDataFrame(new + new[-90:], schema)
    found = lambda x, y: {(r.id, r.change, tuple(r.changed_columns)) for r in delivery_differences(x, y, "id").collect()}
    want = plain_differences(old, new, names)
    assert found(a, b) == want and len(want) > 80
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(b, a) == {(k, swap[c], n) for k, c, n in want}
    same = delivery_differences(a, a.repartition(3), "id")
    assert same.count() == 0 and "FileScan" not in same._jdf.queryExecution().executedPlan().toString()
    assert found(a.limit(0), b) == {(r[0], "added", ()) for r in new if r[0] is not None}


def test_reports_do_not_depend_on_the_time_zone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = lambda: [
        sorted(map(str, deliveries.late_claims(spark, root).select("policy_type", "report_month", "claims", "late_claims").collect())),
        sorted(map(str, deliveries.cover_check(spark, root).select("claim_id", "term_id", "covered").collect())),
        sorted(map(str, deliveries.loss_ratio(spark, root).select("policy_type", F.round("net_claims", 2)).collect())),
    ]
    want = rows()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
