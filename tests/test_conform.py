"""Lookup conformance by alias lists."""

import pytest

from lossrun.operators.conform import SchemaError, conform_handlers, conform_rates, conform_status, resolve_column


def test_exact_alias_order_wins():
    assert resolve_column(["rate", "Rate"], ["rate_factor", "Rate", "rate"]) == 1


def test_case_insensitive_fallback_and_ambiguity():
    assert resolve_column(["policy_type", "Handler_Name"], ["handler_name", "HandlerName"]) == 1
    with pytest.raises(SchemaError):
        resolve_column(["HANDLER_NAME", "handler_NAME"], ["handler_name"])


def test_rates_need_a_rate_column(spark):
    df = spark.createDataFrame([("AUTO", 1.0)], "policy_type STRING, factor DOUBLE")
    with pytest.raises(SchemaError, match="factor"):
        conform_rates(df)


@pytest.mark.parametrize("name", ["rate_factor", "Rate", "rate", "rateFactor", "RATE"])
def test_rate_aliases(spark, name):
    df = spark.createDataFrame([("AUTO", 1.5), (None, 2.0)], f"policy_type STRING, `{name}` DOUBLE")
    out = conform_rates(df)
    assert out.columns == ["policy_type", "rate_factor"]
    assert sorted(out.collect(), key=str) == sorted([("AUTO", 1.5), (None, 2.0)], key=str)


def test_handlers_default_to_null_name(spark):
    df = spark.createDataFrame([("AUTO", 1)], "policy_type STRING, other INT")
    out = conform_handlers(df)
    assert out.columns == ["policy_type", "handler_name"] and out.first().handler_name is None


def test_handler_key_must_exist(spark):
    df = spark.createDataFrame([("AUTO", "h")], "line STRING, handler STRING")
    with pytest.raises(SchemaError, match="line"):
        conform_handlers(df)


def test_status_aliases(spark):
    df = spark.createDataFrame([("AUTO", "Approved", "ok", 1.0)], "PolicyType STRING, Status STRING, StatusDescription STRING, ClaimAmount DOUBLE")
    out = conform_status(df)
    assert out.columns == ["policy_type", "claim_status", "status_description", "amount"]
    assert out.first() == ("AUTO", "Approved", "ok", 1.0)


def test_status_key_missing(spark):
    df = spark.createDataFrame([("AUTO", 1.0)], "policy_type STRING, amount DOUBLE")
    with pytest.raises(SchemaError):
        conform_status(df)


def test_columns_differing_only_in_case_stay_apart(spark):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        df = spark.createDataFrame([("AUTO", "a", "b")], "policy_type STRING, handler STRING, Handler STRING")
        assert conform_handlers(df).first().handler_name == "a"
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_exact_alias_goes_before_the_key_in_another_case(spark):
    from lossrun.operators.conform import conform_status

    statuses = spark.createDataFrame([("AUTO", "wrong", "right")], "policy_type STRING, Claim_Status STRING, status STRING")
    assert conform_status(statuses).first().claim_status == "right"


def test_pivot_keeps_values_that_differ_in_case_apart(spark):
    from lossrun.operators.pivot import sum_pivot

    rows = [("a", "Approved", 1.0), ("a", "approved", 2.0), ("a", "null", 3.0), ("a", None, 4.0)]
    table = sum_pivot(spark.createDataFrame(rows, "k STRING, s STRING, x DOUBLE"), "k", "s", "x")
    assert table.columns == ["k", "Approved", "approved", "null", "null"]
    assert tuple(table.first()) == ("a", 1.0, 2.0, 3.0, 4.0)
