"""The reserving job on a case worked out by hand and against SQL."""

import datetime as dt

import pytest

from lossrun.plans import reserving
from tests.helpers import duckdb_rows, same_rows


def test_case_worked_out_by_hand(spark, scratch):
    day = lambda month, d=1, year=2025: dt.datetime(year, month, d, 12)
    claims = [
        (1, " auto", 120.0, 20.0, day(1), day(2)),  # first quarter, loaded in it
        (2, "AUTO", 50.0, 0.0, day(3, 31), day(4)),  # loaded one quarter later
        (3, "Auto ", 30.0, 0.0, day(2), day(7)),  # two quarters later
        (4, "AUTO", 200.0, 0.0, day(4), day(4)),
        (5, "AUTO", 10.0, None, day(5), day(9)),  # no net amount
        (6, "AUTO", 80.0, 0.0, day(8), day(9)),
        (7, "AUTO", 999.0, 0.0, day(8), day(10)),  # loaded too late
        (8, "AUTO", 999.0, 0.0, None, day(8)),
        (9, None, -5.0, 0.0, day(1), day(1)),
    ]
    schema = "claim_id BIGINT, policy_type STRING, claim_amount DOUBLE, recovery_amount DOUBLE, reported_at TIMESTAMP, loaded_at TIMESTAMP"
    frame = spark.createDataFrame(claims + claims[:3], schema)
    for name, kind in [("policy_id", "bigint"), ("customer_name", "string"), ("premium", "double"), ("claim_status", "string"), ("reported_net_claim", "double")]:
        frame = frame.selectExpr("*", f"cast(null AS {kind}) AS {name}")
    frame.write.parquet(f"{scratch}/claims.parquet")
    for _ in range(2):
        rows = reserving.reserve_run(spark, scratch, f"{scratch}/out", dt.date(2025, 10, 1)).collect()
    # Growth: (150 + 200) / (100 + 200) in the next quarter, 180 / 150 in the one after.
    first, second = 350 / 300, 180 / 150
    q = lambda month: dt.date(2025, month, 1)
    want = [
        ("AUTO", q(1), 2, 180.0, 1.0, 180.0),
        ("AUTO", q(4), 1, 200.0, second, 200 * second),
        ("AUTO", q(7), 0, 80.0, first * second, 80 * first * second),
        (None, q(1), 2, -5.0, 1.0, -5.0),
    ]
    assert same_rows(rows, want)
    triangle = {(r.policy_type, r.quarter % 4, r.k): r.total for r in spark.read.parquet(f"{scratch}/out/triangle").collect()}
    assert triangle == {("AUTO", 0, 0): 10000, ("AUTO", 0, 1): 15000, ("AUTO", 0, 2): 18000, ("AUTO", 1, 0): 20000, ("AUTO", 1, 1): 20000, ("AUTO", 2, 0): 8000, **{(None, 0, k): -500 for k in range(3)}}
    assert spark.read.parquet(f"{scratch}/out/factors").count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    assert same_rows(reserving.reserve_run(spark, root, scratch).collect(), duckdb_rows(root, reserving.RESERVE_SQL)[1])
