import base64
import hashlib
import math
import random
import re
import string
from itertools import pairwise

from pyspark.sql import functions as F

from lossrun.llm.secrets import RANDOM, mask_secrets, randomness, secret_spans

PATTERNS = [
    ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def base_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, ok) in enumerate(PATTERNS) for m in re.finditer(pattern, text or "") if ok(m)]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def made_up(rnd, alphabet, n):
    """A key made up for the test."""
    return "".join(rnd.choice(alphabet) for _ in range(n))


def texts():
    rnd = random.Random(8)
    hexes, keys = "0123456789abcdef", string.ascii_letters + string.digits
    return [
        None, "", "nothing here", "token=ab", "token=token:abcdefgh", "TOKEN = \"" + made_up(rnd, hexes, 40) + "\"! é😀 passwd:'x.y/z=='",
        "😀 AKIA" + made_up(rnd, string.ascii_uppercase, 16) + " AKIA123", "api_key==abcdef api-key=abcdef secret : 123456 secret  =  'abc",
        made_up(rnd, hexes, 24) + " " + made_up(rnd, hexes, 23) + "Z", "x" + made_up(rnd, hexes, 64) * 2,
        "the key is " + made_up(rnd, keys, 40) + " so keep it", "see /usr/share/doc/package-1/examples/readme for it",
        "é password=" + made_up(rnd, keys, 12) + "\npassword=" + made_up(rnd, keys, 12),
    ]


def test_base_spans_match_a_plain_search(spark):
    rows = list(enumerate(texts())) + [(3, "token=ab"), (None, "token=abcdef")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in secret_spans(docs).collect()}
    for i, text in rows:
        spans = base_spans(text)
        row = found[i]
        assert [s for s in row.spans.split(",") if s and not s.startswith(RANDOM)] == spans, text
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k, *_ in PATTERNS]
    assert secret_spans(docs.limit(0)).count() == 0


def test_random_runs_are_told_from_ordinary_ones(spark):
    rnd = random.Random(9)
    keys = [made_up(rnd, string.ascii_letters + string.digits, rnd.choice([40, 64])) for _ in range(60)]
    names = ["-".join(rnd.choice(["report", "final", "version", "draft", "summary", "copy"]) for _ in range(6)) + f"-{i}" for i in range(140)]
    docs = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(keys + names)], "doc_id long, text string")
    flagged = {r.doc_id for r in secret_spans(docs).collect() if RANDOM in r.spans}
    assert len(flagged & set(range(60))) >= 50
    assert len(flagged - set(range(60))) <= 7


def test_masking_removes_secrets_only(spark):
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts())], "doc_id long, text string, lang string")
    for row in mask_secrets(docs).collect():
        text = texts()[row.doc_id]
        assert not base_spans(row.text)
        if not base_spans(text) and row.doc_id != 10:
            assert row.text == text


def plain_randomness(run, letters):
    """The battery's p-value, letter by letter."""
    size, n, codes = len(letters), len(run), [letters.index(c) for c in run]
    tail = lambda z: 1 / (1 + math.exp(math.sqrt(8 / math.pi) * max(-8, min(8, z)) + 0.07056 * max(-8, min(8, z)) ** 3))
    squares = sum(codes.count(c) ** 2 for c in set(codes))
    uniform = tail((squares * size / n - n - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n))
    turns = sum((a >= size / 2) != (b >= size / 2) for a, b in pairwise(codes))
    product = sum((a - (size - 1) / 2) * (b - (size - 1) / 2) for a, b in pairwise(codes))
    runs = 2 * tail(abs(turns - (n - 1) / 2) / (math.sqrt(n - 1) / 2))
    serial = 2 * tail(abs(product) / ((size * size - 1) / 12 * math.sqrt(n - 1)))
    return min(1, 3 * min(uniform, runs, serial))


def test_randomness_equals_a_plain_version(spark):
    rnd = random.Random(3)
    hexes, keys = "0123456789abcdef", "0123456789" + string.ascii_uppercase + string.ascii_lowercase
    cases = [(made_up(rnd, hexes, n), hexes) for n in (24, 25, 64, 300)] + [(made_up(rnd, keys, n), keys) for n in (24, 41, 200)]
    cases += [("report-2020-final-version-copy-1".replace("-", "x"), keys), ("ab" * 12 + "01", hexes), ("0" * 30, hexes)]
    got = spark.createDataFrame(cases, "run string, letters string").select("run", randomness(F.col("run"), F.col("letters")).alias("p")).collect()
    for (run, letters), row in zip(cases, got, strict=True):
        assert row.run == run and math.isclose(row.p, plain_randomness(run, letters), rel_tol=1e-9), run


def test_very_long_texts(spark):
    """100,000 made-up assignments in one text and a made-up key of half a megabyte in another."""
    rnd = random.Random(4)
    rows = [(1, "é " + " ".join(f"password=abc{i}xyz" for i in range(100_000))), (2, "x " + base64.b64encode(rnd.randbytes(400_000)).decode().rstrip("=") + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in secret_spans(docs).collect()}
    assert found[1].spans == ",".join(base_spans(rows[0][1])) and found[1].n_assign == 100_000
    assert mask_secrets(docs).filter("doc_id = 1").first().text == "é " + " ".join(["[secret]"] * 100_000)
