"""The corpus pipeline on invented documents with copies, missing values and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from storelens.llm.staging import stage
from storelens.session import fresh_location

SCHEMA = "doc_id long, text string, lang string, score string, n_words string, passage_block string"


@pytest.fixture(scope="module")
def folder(spark):
    pick = random.Random(7)
    words = {lang: ["".join(pick.choices(letters, k=pick.randint(3, 8))) for _ in range(400)]
             for lang, letters in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}
    text = lambda lang, n: " ".join(pick.choices(words[lang], k=n))
    rows = [(i, text(lang, 150), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    item, passage = text("aa", 40), text("bb", 30)
    rows += [(100, rows[0][1] + " more", "aa"), (101, rows[0][1], "aa"), (102, None, "aa"), (103, "12 34", None), (104, "", "bb"),
             (105, text("aa", 60) + " " + item + " " + text("aa", 60), "aa"), (106, text("bb", 80) + " " + passage, "bb"),
             (107, passage + " " + text("bb", 90), "bb"), (None, text("aa", 90), None), (7, text("bb", 70), None)]
    path = fresh_location(spark, "corpus")
    spark.createDataFrame([(*r, "own", "kept", "too") for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(step(spark, docs, folder), "tested-stage")
        assert docs.columns == columns
        assert docs.where("score <> 'own' or n_words <> 'kept' or passage_block <> 'too'").isEmpty()
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        left[name, "rows"] = docs.count()
    assert {102, 103, 104}.isdisjoint(left["language"]) and left["language", "rows"] == 47
    assert len({0, 100, 101} & set(left["near duplicates"])) == 1 and left["near duplicates", "rows"] == 45
    assert len(left["repeated passages"][107].split()) == 90 and len(left["repeated passages"][106].split()) == 110
    assert set(left["repeated passages"]) - set(left["benchmark"]) == {105}
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left["benchmark"])


def test_no_documents_give_no_sequences(spark, folder):
    path = fresh_location(spark, "corpus")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
