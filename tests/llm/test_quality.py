import re
from itertools import product

import numpy as np

from lossrun.llm.crf import LinearChain
from lossrun.llm.quality import _measure, quality_table, quality_verdicts, train


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, dups = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(repeated), failed


def test_counts_match_a_plain_reading(spark):
    prose = "Ünder the old bridge a river runs slowly to the sea and nobody ever counts its many grey stones again. "
    texts = [None, "", " \n\x0b", "a b", "é ü\n\né ü\n x", prose, prose * 2, prose + "\n# | <b> &\n" + prose[:40] + "\n" + prose[:40], "w " * 30, "a b c d e f g h a b c d e f g h"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = {r.doc_id: r for r in quality_verdicts(docs, None).collect()}
    for i, text in enumerate(texts):
        assert tuple(rows[i])[1:7] == counts(text), text
        assert rows[i].kept == (not rows[i].base_failed)
    assert quality_verdicts(docs.limit(0), None).count() == 0


def test_viterbi_finds_the_best_of_all_label_sequences():
    rnd = np.random.default_rng(2)
    for length in range(1, 8):
        items, chain = rnd.normal(size=(length, 3)), LinearChain(rnd.normal(size=(3, 2)), rnd.normal(size=(2, 2)))
        score = lambda y: sum((items[t] @ chain.weights)[k] for t, k in enumerate(y)) + sum(chain.moves[a, b] for a, b in zip(y, y[1:], strict=False))
        assert chain.decode(items).tolist() == list(max(product((0, 1), repeat=length), key=score))


def test_verdicts_agree_with_labels_never_trained_on(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    verdicts = quality_verdicts(docs, train(docs, labels.filter("doc_id % 2 = 0"))).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("NOT base_failed")
    good, kept, bad, rejected = verdicts.selectExpr("count_if(quality = 1)", "count_if(quality = 1 AND kept)", "count_if(quality = 0)", "count_if(quality = 0 AND NOT kept)").first()
    assert kept >= 0.995 * good and rejected >= 0.9 * bad
    assert quality_table(spark, f"{data_dir}/sf0.001").count() == 200


def test_boilerplate_around_prose_is_marked(spark, data_dir):
    """Lines of good texts with made-up boilerplate before and after them, in one text."""
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = train(docs, labels.filter("doc_id % 2 = 0"))
    good = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 1"), "doc_id").orderBy("doc_id").limit(60).collect()
    menu = ["$$$ | >>> & *** $$$ <<<", "%% # | $$$ >>> ***"] * 4
    right = total = 0
    for row in good:
        prose = [line for line in row.text.split("\n") if len(line.split()) > 5][:8]
        marks = model.decode(_measure("\n".join(menu + prose + menu).encode())[1])
        right += int((marks == [0] * 8 + [1] * len(prose) + [0] * 8).sum())
        total += len(marks)
    assert right >= 0.95 * total
    mixed = spark.createDataFrame([(1, "\n".join(menu + good[0].text.split("\n")))], "doc_id long, text string")
    assert 0 < quality_verdicts(mixed, model).first().content_share < 1
