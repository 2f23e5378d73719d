from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, root)
        assert new.dtypes == docs.dtypes
        docs = spark.createDataFrame(new.collect(), new.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] == counts[0] and counts[-1] > 0.7 * counts[0]
    assert corpus_pipeline.run(spark, root).count() == counts[-1]
    assert not docs.filter("text rlike 'token = \"[0-9a-f]{40}'").count()


def test_empty_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_odd_rows_go_through_all_stages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    prose = docs.filter("lang IS NOT NULL").orderBy("doc_id").first().text
    words = sorted(set(prose.split()))
    texts = {start: " ".join(words[(start * i * i + i) % len(words)] for i in range(size)) for start, size in ((3, 90), (5, 80), (7, 60_000), (11, 70))}
    # Made-up rows: no text, no letters, no number, a repeated row, a very long text, and two texts under one number.
    odd = [(9001, None), (9002, ""), (9003, " 12 "), (None, texts[3]), (9004, texts[5]), (9004, texts[5]), (9005, texts[7]), (9006, texts[11]), (9006, texts[11][::-1][:40] + " " + prose[:200])]
    rows = spark.createDataFrame(odd, "doc_id BIGINT, text STRING").withColumns({c: F.lit(None).cast(t) for c, t in docs.dtypes if c not in ("doc_id", "text")})
    names = ["_lang", "_text", "_id", "_runs", "_length", "_leak", "id", "key", "name", "tokens"]
    docs = docs.unionByName(rows).withColumns({c: F.lit(c) for c in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, root)
        assert new.dtypes == docs.dtypes
        docs = spark.createDataFrame(new.collect(), new.schema)
    assert docs.filter(" OR ".join(f"{c} != '{c}'" for c in names)).isEmpty()
    left = sorted((r.doc_id or 0, r.text) for r in docs.filter("doc_id IS NULL OR doc_id > 9000").collect())
    assert [i for i, _ in left] == [0, 9004, 9005, 9006, 9006] and (9005, texts[7]) in left
    ids = {r.doc_id: r.ids for r in corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()}
    assert len(ids[9005]) > 60_000
