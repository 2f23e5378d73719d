"""Reports on a few claims, against results worked out by hand."""

import datetime as dt

import pytest

from lossrun.plans import basic, joins, quality, windows
from tests.fixtures import T0, claim, write_tables
from tests.helpers import same_rows

# Made-up claims: one of two A claims arrives 8 days late; the B claim has no policy or report time and is delivered twice.
ODD = claim(3, None, "B", "c2", 50.0, 60.0, 0.0, "Odd", reported=None, loaded=T0)
ROWS = [
    claim(1, 101, "A", "c1", 100.0, 0.0, 10.0, "Approved"),
    claim(2, 101, "A", "c1", 300.0, 50.0, 10.0, "Pending", loaded=T0 + dt.timedelta(days=8)),
    ODD,
    ODD,
]

EXPECTED = [
    (basic.type_summary, [("A", 2, 1, 400.0, 50.0, 350.0, 200.0, 20.0), ("B", 2, 0, 100.0, 120.0, -20.0, 50.0, 0.0)]),
    (basic.handler_workload, [("A", "h1", 2, 350.0), ("A", "h2", 2, 350.0), ("C", None, 0, None)]),
    (basic.claims_status_pivot, [("A", 100.0, 250.0, 0.0), ("B", 0.0, 0.0, 0.0)]),
    (basic.policy_concentration, [(1, 101, 2, 0.5), (2, None, 2, 0.5)]),
    (quality.invalid_rows, [(3, None, "B", 50.0, 60.0, "Odd", -10.0)] * 2),
    (quality.repeated_deliveries, [(3, 2)]),
    (quality.late_arrivals, [("A", 2, 0, 1, 0.5), ("B", 2, 2, 0, None)]),
    (joins.summary, [(1, "A", 100.0, 350.0, 200.0), (2, "A", 300.0, 350.0, 200.0), *[(3, "B", 50.0, -20.0, 50.0)] * 2]),
    (
        windows.top_claims,
        [
            ("A", 1, 2, 101, "c1", 300.0, 50.0, "Pending"),
            ("A", 2, 1, 101, "c1", 100.0, 0.0, "Approved"),
            ("B", 1, 3, None, "c2", 50.0, 60.0, "Odd"),
            ("B", 2, 3, None, "c2", 50.0, 60.0, "Odd"),
        ],
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("claims") / "tables"), ROWS, handlers=[("A", "h1"), ("A", "h2"), ("C", None)])


@pytest.mark.parametrize("job,want", EXPECTED, ids=lambda value: getattr(value, "__name__", ""))
def test_report(spark, folder, job, want):
    assert same_rows(job(spark, folder).collect(), want)


def test_rules_by_type(spark, folder):
    broken = {tuple(r) for r in quality.by_type(spark, folder).collect() if r.violations}
    assert broken == {("B", rule, 2, 2) for rule in ("null_policy_id", "invalid_premium", "recovery_exceeds_claim", "invalid_status")}
