"""Runnable jobs: each reads the tables under a root folder and returns a DataFrame.

Every job here has the signature ``(spark, root) -> DataFrame``.  Where a
job's result can be stated in SQL, a DuckDB query over the raw tables
(registered as views named claims, policy_rates, claim_handlers and
claim_statuses) sits beside it as a ``*_SQL`` constant; the tests compare
the two.
"""
