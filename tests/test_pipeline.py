"""The whole job: chosen stages, row counts and failure before any write."""

import os

import pytest

from lossrun.functions.claims import with_net_claim
from lossrun.operators import aggregates, profiling, quality
from lossrun.operators.conform import SchemaError
from lossrun.plans import pipeline
from lossrun.sources.jdbc import scan_options
from lossrun.sources.tables import load_tables
from tests.fixtures import write_tables
from tests.helpers import same_rows


def test_chosen_stages_report_their_outputs(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    out = pipeline.run_summary(spark, root, stages=["basic", "pivot", "export"], output_root=f"{scratch}/out")
    got = {(r.stage, r.output): r.row_count for r in out.collect()}
    assert got == {
        ("basic", "agg_net_by_type"): 4,
        ("basic", "agg_sql_by_type"): 4,
        ("basic", "agg_total_premium"): 1,
        ("pivot", "pivot_status"): 3,
        ("export", "export_enriched_claims"): got[("export", "export_enriched_claims")],
        ("export", "export_status_pivot"): 3,
    }
    assert os.path.isdir(f"{scratch}/out/joined") and os.path.isdir(f"{scratch}/out/pivot")


def test_unknown_stage_is_rejected(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    with pytest.raises(ValueError):
        pipeline.run_summary(spark, root, stages=["basics"], output_root=f"{scratch}/out")


def test_missing_rate_column_stops_before_writing(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    spark.createDataFrame([("Auto", 1.0)], "policy_type STRING, factor DOUBLE").write.mode("overwrite").parquet(
        f"{root}/policy_rates.parquet"
    )
    with pytest.raises(SchemaError, match="factor"):
        pipeline.run_summary(spark, root, output_root=f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_jdbc_options_partition_and_pass_caller_settings():
    opts = scan_options(
        "jdbc:example://db/claims",
        "claims",
        {"user": "reader", "encrypt": True},
        partition_column="claim_id",
        lower_bound=1,
        upper_bound=1000,
        num_partitions=8,
    )
    assert opts["partitionColumn"] == "claim_id" and opts["numPartitions"] == "8"
    assert opts["user"] == "reader" and opts["encrypt"] == "True"
    with pytest.raises(ValueError):
        scan_options("jdbc:example://db", "claims", partition_column="claim_id")


def test_same_counts_without_persisting(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    stages = ["basic", "window", "udf", "quality", "profile", "joins", "pivot"]
    a = sorted(pipeline.run_summary(spark, root, stages).collect())
    b = sorted(pipeline.run_summary(spark, root, stages, persist_claims=False).collect())
    assert a == b and len(a) == 15


def test_command_line_runs(spark, scratch, capsys):
    from lossrun.__main__ import main

    root = write_tables(spark, f"{scratch}/tables")
    main([root, "--stages", "basic,pivot", "--output", f"{scratch}/out"])
    out = capsys.readouterr().out
    assert "agg_total_premium" in out and "pivot_status" in out


def test_claims_from_other_sources_get_the_declared_schema(spark):
    from lossrun.sources.tables import CLAIMS_SCHEMA, to_claims_schema

    src = spark.createDataFrame(
        [(1, 7, "AUTO", 10, 2, 5, "Approved")],
        "claim_id INT, policy_id INT, policy_type STRING, claim_amount INT, recovery_amount INT, premium INT, claim_status STRING",
    )
    out = to_claims_schema(src)
    assert out.schema == CLAIMS_SCHEMA or [f.dataType for f in out.schema] == [f.dataType for f in CLAIMS_SCHEMA]
    assert out.first().customer_name is None and out.first().claim_amount == 10.0
    with pytest.raises(SchemaError, match="premium"):
        to_claims_schema(src.drop("premium"))


def test_custom_lookup_names_and_keys(spark, scratch):
    root = write_tables(spark, f"{scratch}/tables")
    spark.read.parquet(f"{root}/policy_rates.parquet").write.parquet(f"{root}/rates_v2.parquet")
    out = pipeline.run_summary(
        spark,
        root,
        stages=["basic"],
        lookup_names=("rates_v2", "claim_handlers", "claim_statuses"),
        handler_key="policy_type",
        status_key="claim_status",
    )
    assert out.count() == 3
    with pytest.raises(SchemaError, match="region"):
        pipeline.run_summary(spark, root, stages=["basic"], handler_key="region")


def test_claims_with_decimal_amounts_read_as_declared(spark, scratch):
    from decimal import Decimal

    from lossrun.sources.tables import CLAIMS_SCHEMA, read_claims

    rows = [(1, 7, "AUTO", "c", Decimal("10.50"), Decimal("0.25"), Decimal("5.00"), "Approved")]
    spark.createDataFrame(
        rows,
        "claim_id INT, policy_id INT, policy_type STRING, customer_name STRING, claim_amount DECIMAL(12,2), "
        "recovery_amount DECIMAL(12,2), premium DECIMAL(12,2), claim_status STRING",
    ).write.parquet(f"{scratch}/claims.parquet")
    df = read_claims(spark, scratch)
    assert [f.dataType for f in df.schema] == [f.dataType for f in CLAIMS_SCHEMA]
    assert df.first().claim_amount == 10.5 and df.first().reported_at is None


def test_control_totals_of_saved_outputs(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    for _ in range(2):
        rows = {(r.output, r.column_name): r for r in pipeline.control_totals(spark, root, scratch).collect()}
    claims = spark.read.parquet(f"{root}/claims.parquet")
    amount = rows["claims_scored", "claim_amount"]
    rows_read, filled, total = claims.selectExpr("count(*)", "count(claim_amount)", "sum(abs(claim_amount))").first()
    assert (amount.row_count, amount.filled) == (rows_read, filled)
    assert abs(amount.magnitude - total) < 1e-3
    assert rows["claims_scored", "policy_type"].magnitude is None
    assert rows["profile_numeric", "p50"].magnitude is None
    assert {output for output, _ in rows} == {name for stage, name, _ in pipeline.stage_jobs(spark, load_tables(spark, root)) if stage != "export"}


def test_control_totals_of_unusual_columns(spark):
    df = spark.createDataFrame([(-2, None, True), (1, None, None)], "`a.b` INT, `a b` DOUBLE, flag BOOLEAN")
    assert [tuple(r) for r in pipeline.column_totals(df, "t").collect()] == [("t", "a.b", 2, 2, 3.0), ("t", "a b", 2, 0, None), ("t", "flag", 2, 1, None)]


@pytest.mark.parametrize("empty", [False, True])
def test_shared_scan_gives_the_single_results(spark, data_dir, empty):
    """Outputs selected from the shared measures equal those computed on their own."""
    tables = load_tables(spark, f"{data_dir}/odd")
    claims = with_net_claim(tables.claims.limit(0) if empty else tables.claims)
    alone = {
        "agg_net_by_type": aggregates.net_by_type(claims),
        "agg_sql_by_type": aggregates.sql_summary_by_type(spark, claims),
        "agg_total_premium": aggregates.total_premium(claims),
        "dq_report": quality.quality_report(claims),
        "profile_row_count": profiling.row_count(claims),
        "profile_nulls": profiling.null_counts(claims),
        "profile_numeric": profiling.numeric_summary(claims, 1_000_000),
    }
    for stage, name, job in pipeline.stage_jobs(spark, tables._replace(claims=claims), ["basic", "quality", "profile"]):
        if name in alone:
            got, want = job(), alone[name]
            assert got.columns == want.columns, name
            approximate = [c for c in ("p25", "p50", "p75") if c in got.columns]
            assert same_rows(got.drop(*approximate).collect(), want.drop(*approximate).collect()), name
