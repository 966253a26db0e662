"""The corpus jobs over a folder of input tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm import (
    decontaminate, fill_in_middle, imatch, katz, line_dedup, packing, quality, simhash_dedup, substring_dedup,
    suffix_dedup, toxicity, url_filter,
)
from farebox.sources.tables import read_table
from farebox.workspace import Workspace

#: Host and path patterns that decide before the URL classifier.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def byte_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def filter_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allows or blocks the URL of every page."""
    return url_filter.judge(read_table(spark, root, "pages"), url_filter.labelled_urls(spark), URL_RULES)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, root, "documents"), byte_tokenizer(), capacity=1024)


def _remainder(column: str, modulus: int):
    """The remainder of the CRC-32 of a value's text, which sets rows apart for testing."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Learned from the labelled documents, less the fifth of them that is held out."""
    return toxicity.train(docs, labels.where(_remainder("doc_id", 5) != 0))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those that the model never saw."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, root, "labels")))
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "matches")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that belong to ten consecutive words of a benchmark item."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash over four-word shingles."""
    return simhash_dedup.near_duplicates(read_table(spark, root, "documents"), shingle=4, most_bits=4)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without words inside 20 consecutive words that occur earlier."""
    found = substring_dedup.remove_repeated_words(read_table(spark, root, "documents"), length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Documents without bytes inside 100-byte strings that occur earlier."""
    found = suffix_dedup.remove_repeated_bytes(read_table(spark, root, "documents"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_line_chunks(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the runs of two lines or more that occur earlier."""
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited version and to another text."""
    found = imatch.compare_with_edits(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def score_with_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a backoff model of four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_remainder("doc_id", 5) == 1, F.lit(False))
    model = katz.train(docs.where(~held_out))
    return katz.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def rearrange_for_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents, as digests, each with the text rebuilt from it."""
    done = fill_in_middle.rearrange(read_table(spark, root, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those that the model never saw."""
    path = Workspace(spark, "quality").path("statistics")
    quality.document_statistics(read_table(spark, root, "documents")).write.parquet(path)
    statistics = spark.read.parquet(path)
    labels = read_table(spark, root, "labels").where(_remainder("doc_id", 5) != 0)
    model = quality.train(statistics, labels.select("doc_id", F.col("quality").alias("label")))
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    return quality.score(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
