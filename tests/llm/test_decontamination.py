import random

from lossrun.llm.decontamination import leaked_items, without_leaks


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_leaks_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(4)
    words = lambda n: " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 6))) for _ in range(n))
    items = [(i, words(rnd.choice([3, 5, 9, 20, 60, 150]))) for i in range(40)] + [(90, None), (91, " "), (None, "a b c d e")]
    items.append((92, items[3][1]))
    docs = []
    for i in range(60):
        parts = [words(rnd.randint(0, 300))]
        for _ in range(rnd.choice([0, 1, 1, 12])):
            leak = items[rnd.randrange(40)][1].split()
            for _ in range(rnd.randint(0, 2)):
                leak[rnd.randrange(len(leak))] = words(1)
            parts += ["".join(c.upper() if c.isascii() else c for c in " ".join(leak)), words(rnd.randint(0, 50))]
        docs.append((i, " \n".join(parts), i))
    docs += [(100, items[0][1], 0), (101, None, 0), (102, "", 0), (100, items[0][1], 0), (103, " ".join(t for _, t in items[:40]), 0), (None, items[5][1], 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = {}
    for d, text, _ in docs:
        for i, item in items:
            a, b = shingles(text), shingles(item)
            if d is not None and i is not None and b and 100 * len(a & b) >= 80 * len(b):
                expected[d, i] = (len(a & b), len(b))
    rows = leaked_items(frame, bench).collect()
    assert len(expected) > 60
    assert {(r.doc_id, r.item_id): (r.n_shared, r.n_item) for r in rows} == expected and len(rows) == len(expected)
    assert {r.doc_id for r in without_leaks(frame, bench).collect()} == {d for d, *_ in docs} - {d for d, _ in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert leaked_items(docs, items).count() == 1
    assert leaked_items(docs.limit(0), items).count() == leaked_items(docs, items.limit(0)).count() == 0
