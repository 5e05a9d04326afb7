"""Preparation of a document corpus for training: filter, deduplicate and pack.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with the
columns of ``documents``; the last one returns packed sequences.  ``folder`` holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwise.llm.ngram_join import keep_one_per_group
from facetwise.llm.packing import pack_documents
from facetwise.llm.paragraph_dedup import remove_passages, repeated_passages
from facetwise.llm.quality_rules import judge_documents
from facetwise.llm.tables import Stage, prepare
from facetwise.llm.toxicity import score_toxicity, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).filter("toxicity < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return judge_documents(docs).filter("quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group sharing at least 80% of their 5-word shingles."""
    return keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    cleaned = remove_passages(docs, repeated_passages(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("n-gram join", drop_near_duplicates),
    ("paragraph dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``, each written before the next one reads."""
    stage = Stage(prepare(spark), "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, apply in STAGES[:-1]:
        docs = stage.write(apply(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
