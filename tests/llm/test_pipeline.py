"""The corpus pipeline over small made-up documents, with columns named like its own."""

import random

import corpus_pipeline

CLASHING = ("rate", "copies", "group_size", "kept", "keep_id", "text_sha256", "_row", "own0", "source_size")


def _folder(spark, scratch):
    draw = random.Random(4)
    words = ["the", "garden", "river", "stone", "walks", "over", "green", "and", "light", "house", "when", "bird"]
    good = [" ".join(draw.choices(words, k=60)).capitalize() + "." for _ in range(60)]
    bad = ["$$ 99 ## " * 20 + str(i) for i in range(40)]
    texts = good + good[:10] + [good[0] + " End"] * 2 + bad + [None, ""]
    rows = [(i if i % 9 else i % 18, t, "ab"[i % 2], None if i % 5 else "en", len(t or ""), *[i] * len(CLASHING)) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, n_chars int, " + ", ".join(f"{c} int" for c in CLASHING)
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 72), 0) for i in range(len(texts)) if i % 2 and i % 9]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return good, documents


def test_stages_keep_the_users_columns(spark, scratch):
    good, documents = _folder(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    whole = {tuple(r) for r in docs.collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), f"stage{number}")
        assert docs.columns == documents.columns, name
        assert {tuple(r) for r in docs.collect()} <= whole, name
        if number == 0:
            assert sum(r.text in good for r in docs.collect()) == 70, "good documents stay, also beside bad ones of the same id"
        if number == 1:
            assert docs.count() == docs.select("text").distinct().count()
        if number == 2:
            assert sum((r.text or "").startswith(good[0]) for r in docs.collect()) == 1
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert encoded.count() == docs.count()


def test_empty_tables(spark, scratch):
    _folder(spark, scratch)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{scratch}/{name}.parquet").where("false").write.parquet(f"{scratch}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
