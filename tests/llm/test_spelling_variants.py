import random

from lossrun.llm.spelling_variants import spelling_variants, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        rows[word] = len(close)
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, n, rows[word], counts.get(forms[word])))
    return out


def test_equals_comparing_all_pairs(spark):
    rnd, counts = random.Random(5), {}
    for _ in range(120):
        word = "".join(rnd.choice("abé") for _ in range(rnd.randint(1, 12)))
        counts[word] = rnd.choice([2, 3, 40, 500, 7000])
        for _ in range(6):
            i, c = rnd.randint(0, len(word)), rnd.choice("abéz")
            counts[rnd.choice([word[:i] + c + word[i:], word[:i] + c + word[i + 1 :], word[:i] + word[i + 1 :]])] = rnd.choice([2, 3, 40, 500])
    counts |= {"common" + a + b: 3 for a in "abcdefgh" for b in "stuvwxyz"} | {"x" * 200_000: 2, "x" * 199_999: 30, "x" * 199_990 + "y" * 10: 3, "x" * 150_000 + "z" + "x" * 49_999: 3, "\U0001f600abcdef": 2, "abcdef": 20}
    counts.pop("", None)
    frame = spark.createDataFrame([*counts.items()], "word string, n long").selectExpr("*", "1 AS key", "2 AS size")
    assert {tuple(r) for r in spelling_variants(frame).collect()} == plain(counts)


def test_words_of_texts(spark):
    texts = ["Straße CAFÉAULAIT caféaulait cafÉaulait CaféAulait", None, "", "short short, Letters1letters_LETTERS", "once-only"]
    got = {r.word: r.n for r in word_counts(spark.createDataFrame([(t, "a") for t in texts], "text string, word string")).collect()}
    assert got == {"letters": 3, "caféaulait": 2, "cafÉaulait": 2}


def test_empty(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
