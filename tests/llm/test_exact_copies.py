import hashlib
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

from lossrun.llm.exact_copies import copies_table, copy_groups, heavy_digests, reduce_counters, without_copies
from lossrun.llm.tables import read_table

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def plain(rows):
    """(doc_id, keep_id, group size, digest) of (doc_id, text) rows, by grouping in Python."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        largest = max((i for i in ids if i is not None), default=None)
        out += [(i, largest, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return Counter(out)


def found(df):
    return Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in df.collect())


def test_whole_table_equals_plain_grouping(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        docs = read_table(spark, f"{data_dir}/{folder}", "documents").select("doc_id", "text").collect()
        got = copies_table(spark, f"{data_dir}/{folder}")
        assert found(got) == plain(docs)
        assert got.filter("kept").count() == len({r.text_sha256 for r in got.collect()})


def test_heavy_and_odd_rows(spark):
    rows = [(i, "Hot Text" if i % 2 else "HOT text") for i in range(5000)] + [(5000 + i, f"text {i % 700}") for i in range(4000)]
    rows += [(None, "hot text"), (None, None), (1, ""), (9999, "É"), (9998, "é"), (7, "again"), (7, "again"), (8, "x" * 3_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "0 AS digest", "0 AS row")
    got = copy_groups(docs)
    assert found(got) == plain(rows)
    assert got.filter("kept AND group_size = 2").count() == 2  # the repeated row and the empty texts
    stays = without_copies(docs)
    assert stays.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in stays.collect()]
    assert sorted(texts) == sorted({(t or "").translate(LOWER) for _, t in rows})


def test_empty_table(spark):
    assert copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_frequent_digest_is_named(spark):
    names = [b"a"] * 400 + [b"b"] * 260 + [f"{i}".encode() for i in range(1340)]
    signed = spark.createDataFrame([(bytes(n),) for n in names], "digest binary").repartition(7)
    heavy = {bytes(r.digest) for r in heavy_digests(signed, 10).collect()}
    assert {b"a", b"b"} <= heavy and len(heavy) < 20


def test_counters_never_overcount():
    counts = reduce_counters(Counter({b"a": 9, b"b": 5, b"c": 3, b"d": 3}), 2)
    assert counts == {b"a": 6, b"b": 2}
