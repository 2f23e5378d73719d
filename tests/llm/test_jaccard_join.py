import random

from lossrun.llm.jaccard_join import one_per_component, similar_components

SCHEMA = "doc_id long, text string, lang string, component long"


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in sets}


def corpus(n_copies=60):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 4)))
    texts = [None, "", " \n\t ", "one two", "ONE  Two", "one two three four five", "x " * 400]
    hot = [word() for _ in range(120)]
    for _ in range(n_copies):
        copy = list(hot)
        for _ in range(rnd.randint(0, 4)):
            copy[rnd.randrange(120)] = word()
        texts.append(" ".join(copy))
    passage = " ".join(word() for _ in range(30))
    texts += [f"{' '.join(word() for _ in range(60))} {passage}" for _ in range(30)]
    texts += texts[-3:]
    return [(i, t, "en", i) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in similar_components(docs).collect()} == brute_force(rows)


def test_divided_parts_lose_no_link(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in similar_components(docs, part_sets=8).collect()} == brute_force(rows)


def test_empty_repeated_and_nameless_rows(spark):
    assert similar_components(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "a b c d e f g"
    rows = [(4, text, None, 1), (4, text, None, 1), (None, text, None, 1), (7, text + " h", None, 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((tuple(r) for r in similar_components(docs).collect()), key=str)
    assert found == sorted([(4, 3, 4), (4, 3, 4), (None, 3, 4), (7, 4, 7), (None, 0, None)], key=str)
    assert sorted((r.doc_id or 0) for r in one_per_component(docs).collect()) == [0, 0, 4, 7]
