"""Stages of the corpus pipeline on small made-up tables."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.session import stored


def test_mixing_gives_whole_texts(spark):
    # Made-up texts: every source has three documents of ten words, and "c" asks for more than it has.
    text = {i: " ".join(f"w{i}x{k}" for k in range(10)) for i in range(9)}
    docs = spark.createDataFrame([(i, t, "abc"[i // 3]) for i, t in text.items()], "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, "").collect()
    assert all(r["text"] == text[r["doc_id"]] for r in mixed)
    # The targets are 15, 30 and 45 words; half a document counts as nearer to a whole one.
    assert Counter(r["source"] for r in mixed) == {"a": 2, "b": 3, "c": 5}


def test_rows_with_null_and_repeated_ids(spark):
    # Made-up rows: null ids on copies and on texts of their own, and an id on two different texts.
    long = {c: " ".join(f"{c}{k}" for k in range(40)) for c in "pqrst"}
    rows = [
        (None, long["p"] + " ", "a"), (1, long["p"], "a"), (2, long["p"], "a"),  # the longest copy has no id
        (3, long["q"], "a"), (3, long["r"], "a"), (0, long["r"], "a"),  # one of the texts under id 3 is a copy
        (None, long["s"], "a"), (None, long["t"], "a"), (None, long["t"], "a"), (None, None, "a"),
    ]
    docs = stored(spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, source string, lang string"))
    wanted = [(None, long["p"] + " "), (3, long["q"]), (0, long["r"]), (None, long["s"]), (None, long["t"])]
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stored(stage(spark, docs, ""))
    assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(wanted)


def test_noise_and_languages_never_learned_are_dropped(spark):
    # Made-up texts without a label beside real ones, a tenth of which lose theirs.
    real = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    real = real.withColumn("lang", F.when(F.col("doc_id") % 10 != 0, F.col("lang")))
    texts = ["lyz yxkxlqmf pkdhgtae pazggedfi vlwwej", "Привет мир это русский текст", "Γειά σου κόσμε", "日本語の文章", "12 #", None]
    other = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, real.unionByName(other), "")
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {r["doc_id"] for r in real.select("doc_id").collect()}
