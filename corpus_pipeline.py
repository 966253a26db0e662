"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, repeated lines are cut, one document of each group of
near-duplicates stays, documents that hold benchmark passages go, and the rest is
packed.  Every stage's result is written below the session's checkpoint folder
and read again by the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm import decontaminate, line_dedup, packing, simhash_dedup, toxicity
from farebox.llm.queries import byte_tokenizer, toxicity_model
from farebox.sources.tables import read_table
from farebox.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return toxicity.keep_civil(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")), threshold=0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines, with their new lengths."""
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs, shingle=4, most_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontaminate.keep_clean(docs, read_table(spark, sf_dir, "benchmark"), width=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, one row per piece of a document."""
    return packing.pack(docs, byte_tokenizer(), capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``."""
    space = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(space.path(name))
        docs = spark.read.parquet(space.path(name))
    return docs
