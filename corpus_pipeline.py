"""Turns raw documents into packed training sequences, in stages that each work on what the one before kept.

Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eodlake.llm import language
from eodlake.llm.contamination import without_items
from eodlake.llm.near_duplicates import near_duplicates
from eodlake.llm.packing import pack_documents
from eodlake.llm.queries import tokenizer_file
from eodlake.llm.repeats import without_repeats
from eodlake.session import new_work_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in which a language can be told; lang becomes the language found.

    Without any text of a known language there is nothing to learn from, which is an error unless docs is empty.
    """
    model = language.train(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language in lang, so languages can't be learnt")
    found = language.identify(docs, model, *(
        F.col(f"`{name}`").alias(f"_{name}") for name in docs.columns))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(
        *(F.col("lang_pred" if name == "lang" else f"`_{name}`").alias(name) for name in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that earlier documents have; characters that a cut would split go as a whole."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("text", "n_chars")]
    left = without_repeats(docs, *others, whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(new[name].alias(name) if name in new else F.col(f"more.`{name}`") for name in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of at most 4096."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored in the session's checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
