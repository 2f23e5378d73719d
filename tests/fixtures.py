"""Small hand-built claims tables for unit tests.

The rows are made up for the tests; they hit every band boundary, NULLs,
a NaN amount, odd status spellings, repeated rows and repeated policy ids.
"""

from __future__ import annotations

import datetime as dt

from lossrun.sources.tables import CLAIMS_SCHEMA

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def claim(cid, pid, ptype, name, amount, recovery, premium, status, stored=None, reported=T0, loaded=None):
    return (cid, pid, ptype, name, amount, recovery, premium, status, stored, reported, loaded or reported)


# claim_id, policy_id, policy_type, customer_name, claim_amount, recovery_amount, premium, claim_status
EDGE_ROWS = [
    claim(1, 101, "Auto", "c1", 499.75, 0.0, 100.0, "Approved"),
    claim(2, 102, "Auto", "c1", 500.0, 0.0, 100.0, "Pending"),
    claim(3, 103, "Auto", "c2", 2000.0, 500.0, 200.0, "Rejected"),
    claim(4, 103, "Auto", "c2", 2000.0, 1000.0, 200.0, "Approved"),
    claim(5, 105, "Auto", "c3", None, 0.0, 50.0, "Approved"),
    claim(6, 106, "Home", "c3", 3000.0, 0.0, 0.0, "approved"),
    claim(7, 107, "Home", "c4", 3000.25, 0.0, None, None),
    claim(8, None, "Home", "c4", 100.0, 150.0, 75.0, "Pending"),
    claim(9, None, None, "c5", -20.0, -20.0, -5.0, "Pending"),
    claim(10, 110, "Life", None, 1999.75, None, 300.0, "Escalated"),
]

# Expected labels of the edge rows: claim_id -> (net_claim, claim_category, risk_score, policy_status)
EDGE_LABELS = {
    1: (499.75, "Low", 1.0, "Low Risk"),
    2: (500.0, "Medium", 2.5, "Low Risk"),
    3: (1500.0, "High", 5.0, "Medium Risk"),
    4: (1000.0, "High", 2.5, "Low Risk"),
    5: (None, "Unknown", 0.0, "Pending"),
    6: (3000.0, "High", 5.0, "Medium Risk"),
    7: (3000.25, "High", 5.0, "High Risk"),
    8: (-50.0, "Low", 0.0, "Low Risk"),
    9: (0.0, "Low", 0.0, "Low Risk"),
    10: (None, "Medium", 0.0, "Pending"),
}


def claims_frame(spark, rows=EDGE_ROWS):
    return spark.createDataFrame(rows, CLAIMS_SCHEMA)


def write_tables(spark, folder, claims_rows=EDGE_ROWS, rates=None, handlers=None, statuses=None):
    """Write a complete table set under ``folder`` (lookups default to small made-up tables)."""
    claims_frame(spark, claims_rows).write.parquet(f"{folder}/claims.parquet")
    rates = rates or [("Auto", 1.1), ("Home", 0.9), ("Home", 0.95), ("Cyber", 2.0)]
    handlers = handlers or [("Auto", "h1"), ("Auto", "h2"), ("Life", None), (None, "h3")]
    statuses = statuses or [
        ("Auto", "Approved", "Accepted", 10.0),
        ("Home", "Approved", "Accepted", None),
        ("Auto", "Pending", "Waiting", 5.0),
        ("Life", None, None, 7.0),
    ]
    spark.createDataFrame(rates, "policy_type STRING, rate DOUBLE").write.parquet(f"{folder}/policy_rates.parquet")
    spark.createDataFrame(handlers, "policy_type STRING, handler STRING").write.parquet(f"{folder}/claim_handlers.parquet")
    spark.createDataFrame(statuses, "policy_type STRING, status STRING, description STRING, amount DOUBLE").write.parquet(
        f"{folder}/claim_statuses.parquet"
    )
    return folder
