"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and writes what it
keeps as Parquet. All but the last return the columns they were given. Start
it with ``run(spark, folder)``, where the folder holds the tables
``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import decontamination, language, near_duplicates, packing, repeated_passages
from storelens.llm.queries import BYTE_TOKENIZER, tokenizer_file
from storelens.llm.staging import folded, stage, table, unfolded, with_ids


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without letters go."""
    return language.keep_identified(docs, language.learn_filters(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that an earlier document has; documents that held nothing else go."""
    cut = repeated_passages.remove_repeats(folded(docs, "doc_id", "text")).where("n_removed = 0 or n_removed < n_words")
    cut = unfolded(cut, docs.columns, "doc_id", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no test item."""
    found = decontamination.contained_items(docs, table(spark, sf_dir, "benchmark"))
    return with_ids(docs, stage(found.select("doc_id").distinct(), "leaks"), inside=False)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), end_id=0)


STAGES = [
    ("language", identified_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
