"""The corpus jobs with their production settings, each over a whole table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (
    decontamination, filter_audit, fingerprints, language, main_text, near_duplicates, packing, repeated_passages, repetition,
    sharding, token_files, url_rules,
)
from storelens.llm.staging import table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids bit-packed, read the files back and describe each document's ids."""
    docs = table(spark, folder, "documents")
    files = token_files.write_token_files(docs, tokenizer_file(WORD_TOKENIZER), end_id=1, drops_space=True)
    return token_files.read_token_files(files)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 24 shards of near-equal bytes."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_rules.judge_urls(table(spark, folder, "pages"), URL_RULES)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure repetition in every document and say which to keep."""
    return repetition.judge_repetition(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document's tokens into training sequences of up to 1024."""
    docs = table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), end_id=0)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents, by id, is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    filters = language.learn_filters(docs.where(~held_out))
    judged = language.identify_language(docs.select("doc_id", "text"), filters)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a test item of the benchmark."""
    return decontamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; per document, what is gone and a digest of what is left."""
    cut = repeated_passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are near copies of each other, directly or through others."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are nearly equal, directly or through others."""
    return fingerprints.fingerprint_groups(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes, for every language and every order of the filters."""
    return filter_audit.audit(filter_audit.failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))
