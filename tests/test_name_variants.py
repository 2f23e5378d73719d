"""Holder-name variants, checked against a plain-Python grouping."""

import unicodedata

from lossrun.operators import quality
from tests.fixtures import claim

# Made-up holder names for the test, in several spellings of each.
NAMES = [
    "Amélie Dubois",
    unicodedata.normalize("NFD", "Amélie Dubois"),
    "AMÉLIE DUBOIS",
    "  amélie   dubois ",
    "Nordic Fleet Logistics AB",
    "nordic fleet logistics ab",
    "Jonas Berg",
    "山田 太郎",
    "山田  太郎",
    None,
]


def _python_key(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def test_variants_match_python_grouping(spark):
    from lossrun.sources.tables import CLAIMS_SCHEMA

    rows = [claim(i, 100 + i % 3, "AUTO", n, 1.0, 0.0, 1.0, "Approved") for i, n in enumerate(NAMES * 2)]
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    got = {r.holder: (r.spellings, r.claim_rows, r.policies) for r in quality.holder_name_variants(df).collect()}
    groups = {}
    for r in rows:
        if r[3] is not None:
            groups.setdefault(_python_key(r[3]), []).append(r)
    want = {}
    for members in groups.values():
        spellings = {m[3] for m in members}
        if len(spellings) > 1:
            want[min(spellings)] = (len(spellings), len(members), len({m[1] for m in members}))
    assert got == want
    assert len(want) == 3
