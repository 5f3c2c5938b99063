"""One entry point per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``. Every job
reads the whole table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderrisk.llm.common import crc_fold, hold
from orderrisk.llm.decontamination import find_benchmark_items
from orderrisk.llm.licenses import find_licenses, notices
from orderrisk.llm.line_templates import drop_recurring_lines
from orderrisk.llm.partial_matching import score_texts
from orderrisk.llm.quality import fit_quality, quality_scores, quality_statistics
from orderrisk.llm.ranked_search import ranked_search
from orderrisk.llm.repeated_passages import remove_repeats
from orderrisk.llm.sentencepieces import PieceModel, encode_documents
from orderrisk.llm.simhash import near_duplicate_groups
from orderrisk.llm.token_alignment import align_tokens, link_counts
from orderrisk.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, toxicity_scores
from orderrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from orderrisk.llm.vector_search import top_inner_products


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles, in hexadecimal,
    and the smallest document id that links of at most three bits reach."""
    groups = near_duplicate_groups(_read(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


# A fifth of the labelled documents is kept from toxicity training, to judge
# it by, and at most about this many of the others are learned from.
TOXICITY_FOLDS, TOXICITY_HELD_OUT, TOXICITY_SAMPLE = 5, 0, 12_000


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Learned from the labels of documents outside the held-out fold."""
    labels = _read(spark, data_dir, "labels").where(crc_fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT)
    return fit_toxicity(labelled_sample(_read(spark, data_dir, "documents"), labels, "toxic", TOXICITY_SAMPLE))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    held_out = crc_fold("doc_id", TOXICITY_FOLDS) == TOXICITY_HELD_OUT
    scores = toxicity_scores(_read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(_read(spark, data_dir, "documents"), dropped_col="n_dropped").select(
        "doc_id", "n_dropped", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item whose text the document holds."""
    return find_benchmark_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def default_piece_model() -> PieceModel:
    """The public 32,000-piece vocabulary in the folder TOKENIZER_DIR names."""
    return PieceModel.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    return encode_documents(_read(spark, data_dir, "documents"), default_piece_model())


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of four fifths of the
    corpus, beside that of plain word counts."""
    held_out = crc_fold("doc_id", 5) == 1
    scores = score_texts(_read(spark, data_dir, "documents"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and verdict, learned from the labels of
    three quarters of the documents."""
    held_out = crc_fold("doc_id", 4) == 2
    statistics = hold(quality_statistics(_read(spark, data_dir, "documents")))
    model = fit_quality(statistics, _read(spark, data_dir, "labels").where(~held_out), threshold=0.7)
    return quality_scores(statistics, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest inner products."""
    return top_inner_products(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20).select(
        "query_id", "rank", "vec_id", "score")


URL_RULES = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/"),
             UrlRule(BLOCK, "example.com", "/de/"), UrlRule(ALLOW, "org", "/fr/")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by model."""
    return filter_urls(_read(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in a document."""
    return find_licenses(_read(spark, data_dir, "documents"), notices(spark))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one in strings of 50 bytes,
    and a digest of the rest."""
    found = remove_repeats(_read(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return ranked_search(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), k=50)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the public byte-level and piece vocabularies in the folder that
    TOKENIZER_DIR names cut every document, and how usual its links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(_read(spark, data_dir, "documents"), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
