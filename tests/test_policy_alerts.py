"""Policy alerts against a plain pass over all claims, however they are cut into batches."""

import datetime as dt
import random

import pytest

from lossrun.sources.tables import CLAIMS_SCHEMA, to_claims_schema
from lossrun.streaming.claims_stream import claims_source
from lossrun.streaming.policy_alerts import read_policy_alerts, run_policy_alerts
from tests.fixtures import claim

T = dt.datetime(2024, 3, 1)
DAY = dt.timedelta(days=1)


def plain_alerts(rows, count, window, pause):
    earlier, last, out = {}, {}, set()
    for at, claim_id, policy in sorted({(r[10], r[0], r[1]) for r in rows if r[1] is not None}):
        times = earlier.setdefault(policy, [])
        times.append(at)
        if sum(at - t <= window for t in times) >= count and (policy not in last or at - last[policy] >= pause):
            last[policy] = at
            out.add((policy, at, claim_id, times[-count]))
    return out


@pytest.mark.parametrize(("count", "cuts"), [(5, [0, 130, 131, 260, 400]), (1, [0, 200, 400]), (3, [0, 400])])
def test_alerts_do_not_depend_on_batches(spark, scratch, count, cuts):
    # Made-up arrivals: few policies, equal times, exact distances of 30 days, repeated rows.
    rnd = random.Random(4)
    rows = [claim(i, rnd.choice([None, 1, 1, 1, 2, 3, 4]), "Auto", "c", 1.0, 0.0, 1.0, "Pending", loaded=T + rnd.randint(0, 200) * DAY) for i in range(380)]
    rows = sorted(rows + rows[:20], key=lambda r: (r[10], r[0]))
    landing, out, progress = (f"{scratch}/{name}" for name in ("landing", "alerts", "progress"))
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = rows[start:end]
        rnd.shuffle(part)
        spark.createDataFrame(part, CLAIMS_SCHEMA).write.parquet(f"{landing}/{i}")
        run_policy_alerts(claims_source(spark, landing), out, progress, count=count)
    run_policy_alerts(claims_source(spark, landing), out, progress, count=count)
    found = [tuple(r) for r in read_policy_alerts(spark, out).collect()]
    want = plain_alerts(rows, count, 30 * DAY, 30 * DAY)
    assert len(found) == len(want) > 5 and set(found) == want


def test_policies_are_handled_many_at_a_time(spark, scratch):
    # Made-up arrivals: 50,000 policies with a claim each month, and one in 1,000 with five more in the last one.
    month = "timestamp_seconds(1700000000 + 2592001L * month)"
    claims = spark.range(50_000).selectExpr("id AS policy_id", "explode(sequence(0, 5)) AS month").selectExpr("policy_id * 100 + month AS claim_id", "policy_id", f"{month} AS loaded_at")
    more = spark.range(0, 50_000, 1000).selectExpr("id AS policy_id", "explode(sequence(6, 10)) AS n", "5 AS month").selectExpr("policy_id * 100 + n AS claim_id", "policy_id", f"{month} AS loaded_at")
    rows = to_claims_schema(claims.unionByName(more).selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {c}" for c in ("claim_amount", "recovery_amount", "premium")], "'' AS policy_type", "'' AS claim_status"))
    states = []
    for i, part in enumerate(("month(loaded_at) IN (11, 12)", "month(loaded_at) NOT IN (11, 12)")):
        rows.filter(part).write.parquet(f"{scratch}/landing/{i}")
        run_policy_alerts(claims_source(spark, f"{scratch}/landing"), f"{scratch}/alerts", f"{scratch}/progress")
        states.append(spark.read.format("statestore").load(f"{scratch}/progress").count())
    found = read_policy_alerts(spark, f"{scratch}/alerts").collect()
    assert sorted((r.policy_id, r.claim_id) for r in found) == [(p, p * 100 + 9) for p in range(0, 50_000, 1000)]
    assert max(states) < 5_000
