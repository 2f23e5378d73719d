import math
import random

import numpy as np

from lossrun.llm import language
from lossrun.llm.language import LanguageModel, identify, in_known_language, languages_table, train


def slow_bits(training, text):
    """Code length of ``text`` by walking the contexts of each byte."""
    counts = {}
    data = b"\n" * 3 + b"\n\n\n".join(training)
    for i in range(3, len(data)):
        for k in range(4):
            counts.setdefault(data[i - k : i], {}).setdefault(data[i], 0)
            counts[data[i - k : i]][data[i]] += 1
    data, bits = b"\n\n\n" + text, 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            seen = counts.get(data[i - k : i])
            if seen:
                total = sum(seen.values()) + len(seen)
                if data[i] in seen:
                    bits += math.log2(total / seen[data[i]])
                    break
                bits += math.log2(total / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_walk_through_the_contexts(monkeypatch):
    rnd = random.Random(1)
    make = lambda letters: "".join(rnd.choice(letters) for _ in range(rnd.randint(1, 80))).encode()
    training = {"x": [make("abc ") for _ in range(5)], "y": [make("bcdé ") for _ in range(5)]}
    texts = [b"", *(make("abcdz é") for _ in range(20))]
    expected = [[slow_bits(training[name], t) for name in ("x", "y")] for t in texts]
    model = LanguageModel(training)
    assert np.allclose(model.code_lengths(texts), expected, rtol=1e-5)
    monkeypatch.setattr(language, "BLOCK_BYTES", 16)
    assert np.allclose(model.code_lengths(texts), expected, rtol=1e-5)


def test_odd_rows_are_undetermined(spark):
    schema = "doc_id long, text string, lang string, score string"
    docs = spark.createDataFrame([(1, "the and of the", "en", ""), (2, "der die und das", "de", ""), (3, None, "en", ""), (4, "12 ... 7", None, ""), (5, "", "en", ""), (2, "der die und das", "de", ""), (None, "the of", None, "")], schema)
    model = train(docs)
    rows = sorted(((r.doc_id or 0, r.lang_pred, r.score) for r in identify(docs, model).collect()))
    assert [(i, lang) for i, lang, _ in rows] == [(0, "en"), (1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und")]
    assert all(0 <= s <= 1 for _, _, s in rows)
    assert train(docs.limit(0)) is None
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
    assert sorted((r.doc_id or 0) for r in in_known_language(docs, model).collect()) == [0, 1, 2, 2]


def test_held_out_accuracy(spark, data_dir):
    found = languages_table(spark, f"{data_dir}/sf0.01").filter("held_out")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    right, total = found.join(docs, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(lang)").first()
    assert total > 100 and right >= 0.97 * total
