"""Stages of the corpus pipeline on rows made up for the tests."""

import random

import corpus_pipeline
from forkyard.llm import quality_rules

WORDS = "stone river garden music winter paper bridge silver market window letter summer forest morning candle".split()


def _prose(seed, size=150, words=WORDS):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(size))


def test_one_of_five_copies_stays_whatever_their_ids(spark, tmp_path):
    copy, other = _prose(1), _prose(2)
    rows = [(1, copy, "en"), (1, copy, "en"), (None, copy, "en"), (None, copy, "en"), (2, copy, "en"), (2, other, "en"), (3, None, "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", copy, other])


def test_text_in_a_language_without_common_words_is_kept(spark):
    italian = "il di che è non per una sono con del mare vento casa strada quando ancora sempre tutto molto dopo".split()
    english = [*quality_rules.COMMON_WORDS["en"], *WORDS]
    rows = [(i, _prose(i, 300, english), "en") for i in range(20)]
    rows += [(100, _prose(100, 300, italian), "it"), (101, _prose(101, 300, italian), "en")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    kept = {r.doc_id: r.quality.kept for r in judged.collect()}
    assert kept[100] and not kept[101] and all(kept[i] for i in range(20))
