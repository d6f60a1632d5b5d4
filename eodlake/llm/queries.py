"""Corpus queries over the tables of a folder, each a thin call of its operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eodlake.llm import language, quality, url_rules
from eodlake.llm.contamination import contained_items
from eodlake.llm.edit_fingerprints import fingerprints
from eodlake.llm.licenses import license_notices
from eodlake.llm.near_duplicates import near_duplicates
from eodlake.llm.packing import pack_documents
from eodlake.llm.repeats import without_repeats
from eodlake.llm.token_counts import count_tokens, piece_scores

PACKED_TOKENIZER = "word_bpe_49k.json"
COUNTED_PIECES = "piece_bpe_32k.model"
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file(name: str = PACKED_TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document under links of 0.8 or more on four-word shingles; one of each group is kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())


def remainder(parts: int) -> Column:
    """Fold of a document: the CRC of its id as text, modulo parts."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; the rest are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.train(docs.where(remainder(3) != 1))
    return language.identify(docs, model, (remainder(3) == 1).alias("held_out"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels of three quarters of them; the rest are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs.where(remainder(4) != 2), labels.where(remainder(4) != 2))
    return quality.score(docs, model, (remainder(4) == 2).alias("held_out")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return url_rules.judge(spark.read.parquet(f"{folder}/pages.parquet"), url_rules.write_rules(spark, URL_RULES))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), piece_scores(tokenizer_file(COUNTED_PIECES)))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that they contain."""
    return contained_items(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their places."""
    return license_notices(spark.read.parquet(f"{folder}/documents.parquet"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how near it stays to the document's edited text and to the next one."""
    return fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte stretches that earlier documents have."""
    left = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select(
        "doc_id", (F.col("n_kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
