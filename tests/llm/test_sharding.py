import zlib
from collections import Counter, defaultdict

from lossrun.llm import sharding
from lossrun.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, shard string, group int"


def check(frame, shards):
    rows = balanced_shards(frame, shards).collect()
    source = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in frame.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == source
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.law == "rows" and r.grown_shard is None and 0 <= r.shard < shards
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_copies_share_a_shard_and_counts_are_even(spark, monkeypatch):
    texts = {i: f"text {i if i % 3 else i // 12}" for i in range(403)}
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    for rows_a_task in (500_000, 20):
        monkeypatch.setattr(sharding, "ROWS_A_TASK", rows_a_task)
        where = defaultdict(set)
        for r in check(frame, 7):
            where[texts[r.doc_id]].add(r.shard)
        assert sum(len(s) > 1 for s in where.values()) == 0


def test_a_group_larger_than_a_shard_is_spread_over_few(spark):
    frame = spark.createDataFrame([(i, "same" if i < 100 else f"t{i}", "x", 1) for i in range(300)], SCHEMA)
    held = Counter(r.shard for r in check(frame, 8) if r.doc_id < 100)
    assert len(held) <= 8 and max(held.values()) >= 37


def test_a_large_group_fills_as_few_shards_as_it_can(spark):
    frame = spark.createDataFrame([(i, "same" if i < 1600 else f"t{i if i >= 2400 else i // 2}", "x", 1) for i in range(4800)], SCHEMA)
    rows = check(frame, 16)
    assert len({r.shard for r in rows if r.doc_id < 1600}) == 6


def test_copies_meet_elsewhere_when_their_shard_is_full(spark):
    texts = {i: "same" if i < 400 else f"t{i if i >= 1200 else i // 2}" for i in range(4800)}
    where = defaultdict(set)
    for r in check(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA), 16):
        where[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) > 1 for t, s in where.items() if t != "same") == 0 and len(where["same"]) == 2


def test_copies_stay_together_without_single_rows(spark):
    texts = {i: f"t{i // 2}" for i in range(3200)}
    where = defaultdict(set)
    for r in check(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA), 16):
        where[texts[r.doc_id]].add(r.shard)
    assert sum(len(s) > 1 for s in where.values()) == 0


def test_odd_rows(spark):
    check(spark.createDataFrame([(1, None, "", 1), (1, None, "", 1), (None, "", "", 1), (None, "a", "", 1), (2, "é" * 9, "", 1)], SCHEMA), 4)
    assert balanced_shards(spark.createDataFrame([], SCHEMA)).count() == 0
