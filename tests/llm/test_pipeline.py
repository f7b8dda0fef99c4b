"""The whole corpus pipeline on a small folder of tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from kerbside.config import new_run_dir

# Invented words of two languages, enough to tell them apart.
WORDS = {
    "en": "the river was cold and they walked along its bank with their children before winter came".split(),
    "de": "der Fluss war kalt und sie gingen mit ihren Kindern am Ufer entlang bevor der Winter kam".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _language string, row string"


def _text(seed, lang, words=80):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS[lang]) for _ in range(words))


def _folder(spark, rows, items):
    folder = new_run_dir(spark, "t-corpus")
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or ""), "kept", "x") for i, t, lang in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark):
    clean = [(i, _text(i, lang), lang) for i in range(40) for lang in [("en", "de")[i % 2]]]
    item = _text("item", "en", 30)
    odd = [
        (100, None, "en"), (101, "", None), (102, "12 %", "de"), (103, clean[0][1], "en"), clean[3],
        (104, f"{_text(104, 'en', 20)} {item}", "en"),
        # The password is made up for the test.
        (105, f"{_text(105, 'en')} password = hunter2hunter2 {_text(106, 'en')}", None),
        (None, _text(107, "de"), "de"),
    ]
    folder = _folder(spark, clean + odd, [(1, item), (2, None)])
    kept = known = corpus_pipeline.known_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "_language", "row"]
    assert {r[0] for r in known.select("_language").collect()} == {"kept"}
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "source", "lang", "ids"]
    ids = [r.doc_id for r in found.collect()]
    assert sorted(ids, key=lambda i: (i is None, i)) == [*range(40), 105, None]
    assert all(r.ids for r in found.collect())


def test_pipeline_of_no_documents(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [(1, "an item")])).count() == 0
