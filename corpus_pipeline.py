"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, and is written before the next one
starts, so a failed run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import contaminated_documents
from orderlens.llm.line_dedup import drop_repeated_passages
from orderlens.llm.near_dedup import near_duplicates
from orderlens.llm.packing import packed_sequences
from orderlens.llm.quality_rules import quality_verdicts
from orderlens.sources.intermediate import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.join(quality_verdicts(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those of which nothing is left go."""
    left = drop_repeated_passages(docs).filter("n_removed_chunks = 0 OR text <> ''").select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def untested_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contaminated_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_passages),
    ("near dedup", distinct_documents),
    ("decontamination", untested_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
