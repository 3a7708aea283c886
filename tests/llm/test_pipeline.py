"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_missing_and_shared_ids_lose_no_documents(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(9)]
    ids = [None, None, None, 7, 7, 7, 8, 9, 10]
    rows = [(i, t, "a") for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([(11, texts[8], "a"), (None, texts[7], "a"), *rows, rows[0]], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(rows, key=str)
    # The mix takes one and a half times the words of its only source.
    mixed = [row["text"] for row in corpus_pipeline.mix(spark, kept, "").collect()]
    assert set(mixed) <= set(texts) and len(mixed) in (13, 14) and max(map(mixed.count, texts)) == 2
