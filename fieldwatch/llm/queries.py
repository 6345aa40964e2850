"""The operators applied to the whole tables of a data folder.

Each function takes (spark, folder). The folder holds ``documents`` (doc_id, text),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwatch.llm import (
    codec, decontaminate, language_model, near_duplicates, neighbours, quality, repeats, resampling, sentence_pieces, token_counts, warc,
)
from fieldwatch.llm.pieces import tokenizer_file
from fieldwatch.llm.store import read_table
from fieldwatch.llm.token_files import read_tokens, write_tokens
from fieldwatch.session import new_work_dir


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, each payload once, and describe the records as read back."""
    pages = read_table(spark, folder, "pages")
    path = new_work_dir(spark, "warc")
    warc.write_archives(warc.find_revisits(pages), path)
    kind = dict(pages.dtypes)["page_id"]
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "uri",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality.judge(docs, quality.fit_log_ratios(docs, trusted)).select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document repeats from earlier ones, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(docs, join=" ", into="repeats")
    return kept.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("text", 256).alias("kept_sha256"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, shingle=4)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to flat files, and describe them as read back."""
    path = new_work_dir(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), end=2)
    return read_tokens(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = codec.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    decoded = F.sha2("tokens.decoded", 256).alias("decoded_sha256")
    return coded.select("doc_id", "tokens.n_tokens", F.sha2("tokens.ids", 256).alias("ids_sha256"), decoded)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = neighbours.score_by_neighbours(docs, labels, "toxic")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document; a seventh is held out by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = language_model.score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of each document when drawing a tenth that resembles the benchmark."""
    return resampling.importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def sentence_piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, of their places in the text and of the decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = sentence_pieces.model_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = sentence_pieces.encode_with_spans(docs, model)
    digests = (F.sha2(f"tokens.{name}", 256).alias(f"{name}_sha256") for name in ("ids", "decoded", "starts"))
    return coded.select("doc_id", "tokens.n_tokens", *digests)
