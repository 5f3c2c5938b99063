"""Preparation of a text corpus for training, in five stages.

Toxic documents go, then lines that recur across documents, near copies but
for one of each group, and documents that hold benchmark items; what is left
is turned into SentencePiece ids. Each stage reads what the one before it
kept as a stored table, so a failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.llm import jobs
from orderrisk.llm.decontamination import find_benchmark_items
from orderrisk.llm.line_templates import drop_recurring_lines
from orderrisk.llm.sentencepieces import encode_documents
from orderrisk.llm.simhash import near_duplicate_groups
from orderrisk.llm.toxicity import toxicity_scores
from orderrisk.session import checkpoint_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected ids, with all their columns."""
    ids = rejected.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["_rejected"], "left_anti")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scores = toxicity_scores(docs, jobs.toxicity_model(spark, sf_dir))
    return _without(docs, scores.where(F.col("score") >= 0.5))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs; ``n_chars`` follows the text."""
    kept = drop_recurring_lines(docs, dropped_col="_dropped")
    length = F.when(F.col("_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return encode_documents(docs, jobs.default_piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_recurring_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that pass all stages.

    Stages' results are stored in a new folder beside the session's checkpoints.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
