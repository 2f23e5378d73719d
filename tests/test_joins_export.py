"""Join fan-out, NULL keys, the limited self-join and Parquet export round trips."""

import os

from lossrun.operators import joins, pivot
from lossrun.operators.conform import conform_handlers, conform_rates, conform_status
from lossrun.sources import export
from tests.fixtures import claims_frame


def _lookups(spark):
    rates = conform_rates(spark.createDataFrame([("Auto", 1.1), ("Home", 0.9), ("Home", 0.95)], "policy_type STRING, Rate DOUBLE"))
    handlers = conform_handlers(spark.createDataFrame([("Auto", "h1"), ("Auto", "h2"), (None, "h3")], "policy_type STRING, HandlerName STRING"))
    statuses = conform_status(
        spark.createDataFrame(
            [("Auto", "Approved", "ok", 1.0), ("Home", "Approved", "ok", 2.0), ("Home", "Pending", "wait", None)],
            "policy_type STRING, Status STRING, description STRING, Amount DOUBLE",
        )
    )
    return rates, handlers, statuses


def test_inner_and_left_rate_joins(spark):
    claims = claims_frame(spark)
    rates, _, _ = _lookups(spark)
    inner = joins.rate_join(claims, rates, "inner").count()
    left = joins.rate_join(claims, rates, "left").count()
    # Auto 5 claims x 1 rate, Home 3 claims x 2 rates; Life and NULL unmatched.
    assert inner == 5 + 6
    assert left == inner + 2


def test_enrich_multiplies_by_lookup_repeats_and_keeps_names_unique(spark):
    claims = claims_frame(spark)
    rates, handlers, statuses = _lookups(spark)
    e = joins.enrich(claims, rates, handlers, statuses)
    assert len(set(e.columns)) == len(e.columns)
    assert e.columns[-5:] == ["rate_factor", "handler_name", "status_policy_type", "status_description", "amount"]
    c4 = e.filter("claim_id = 4").collect()  # Auto, Approved: 1 rate x 2 handlers x 2 Approved statuses
    assert len(c4) == 4
    c9 = e.filter("claim_id = 9").collect()  # NULL type, Pending: one Pending status row
    assert len(c9) == 1 and c9[0].rate_factor is None and c9[0].handler_name is None


def test_self_join_first_rows(spark):
    pairs = joins.self_join_first(claims_frame(spark), n=4).collect()
    got = sorted((p.left_claim_id, p.right_claim_id) for p in pairs)
    assert got == [(1, 1), (2, 2), (3, 3), (3, 4), (4, 3), (4, 4)]


def test_pair_counts_equal_unlimited_self_join(spark):
    claims = claims_frame(spark)
    total = sum(r.pairs for r in joins.self_join_pair_counts(claims).collect())
    assert total == joins.self_join_first(claims, n=1000).count()


def test_status_pivot_zero_fills_and_names_null(spark):
    statuses = conform_status(
        spark.createDataFrame(
            [("A", "x", 1.0), ("A", "x", 2.0), ("B", None, 4.0), (None, "y", None)],
            "policy_type STRING, status STRING, amount DOUBLE",
        )
    )
    out = pivot.status_pivot(statuses)
    assert out.columns == ["policy_type", "x", "y", "null"]
    got = {r.policy_type: tuple(r)[1:] for r in out.collect()}
    assert got == {"A": (3.0, 0.0, 0.0), "B": (0.0, 0.0, 4.0), None: (0.0, 0.0, 0.0)}


def test_export_replaces_earlier_output(spark, scratch):
    claims = claims_frame(spark)
    rates, handlers, statuses = _lookups(spark)
    e = joins.enrich(claims, rates, handlers, statuses)
    first = export.export_enriched(spark, e, scratch).count()
    again = export.export_enriched(spark, e, scratch)
    assert again.count() == first == e.count()
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, e.collect()), key=str)
    assert export.export_pivot(spark, None, f"{scratch}/none") is None
    assert not os.path.exists(f"{scratch}/none")
    p = export.export_pivot(spark, pivot.status_pivot(statuses), scratch)
    assert p.count() == 2 and os.path.isdir(f"{scratch}/pivot")


def test_lookup_join_split_matches_broadcast(spark, data_dir):
    from lossrun.operators.joins import lookup_join
    from lossrun.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/odd")
    for how in ("inner", "left"):
        want = sorted(map(tuple, lookup_join(t.claims, t.rates, "policy_type", how).collect()), key=str)
        for hot_rows in (1_000_000, 500):
            got = lookup_join(t.claims, t.rates, "policy_type", how, max_broadcast_rows=1, hot_rows=hot_rows)
            assert sorted(map(tuple, got.collect()), key=str) == want


def test_unrated_claims_split_matches(spark, data_dir, monkeypatch):
    import lossrun.operators.joins as joins_module
    from lossrun.operators import aggregates
    from lossrun.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/odd")
    want = sorted(map(tuple, aggregates.unrated_claims(t.claims, t.rates).collect()), key=str)
    monkeypatch.setattr(joins_module.lookup_join, "__defaults__", ("left", 1, 500))
    got = sorted(map(tuple, aggregates.unrated_claims(t.claims, t.rates).collect()), key=str)
    assert got == want and len(want) > 0


def test_partitioned_export_reads_back_whole(spark, scratch):
    claims = claims_frame(spark)
    rates, handlers, statuses = _lookups(spark)
    e = joins.enrich(claims, rates, handlers, statuses)
    back = export.export_enriched(spark, e, scratch, partition_by=["policy_type"])
    assert back.columns == e.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, e.collect()), key=str)
    assert any(name.startswith("policy_type=") for name in os.listdir(f"{scratch}/joined"))
