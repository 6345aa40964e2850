"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents. ``folder`` holds the tables that the
stages compare documents with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm.codec import encode_and_decode
from fieldwatch.llm.decontaminate import drop_documents
from fieldwatch.llm.near_duplicates import near_duplicates
from fieldwatch.llm.pieces import tokenizer_file
from fieldwatch.llm.quality import keep_good
from fieldwatch.llm.repeats import remove_repeats
from fieldwatch.llm.store import read_table, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs, read_table(spark, folder, "labels").where("quality = 1"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; n_chars follows the text."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no considerable share of benchmark passages."""
    return drop_documents(docs, read_table(spark, folder, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return encode_and_decode(docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json")).select("doc_id", "tokens.*")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmark),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
