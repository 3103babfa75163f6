"""Stages of the corpus pipeline: each takes documents and returns those to go on with.

All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.llm import decontamination, near_dedup, pieces, secret_scan, toxicity
from dropline.llm.queries import hit_words, tokenizer_file
from dropline.llm.storage import without_ids
from dropline.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a tagger learned from the table of labels scores 0.7 or more."""
    return toxicity.drop_toxic(docs, toxicity.learn_tagger(docs, read_table(spark, sf_dir, "labels")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose 5-word shingles overlap by at least four fifths."""
    groups = near_dedup.near_duplicates(docs, n=5, percent=80)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"), "doc_id")


def without_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of whose words at least a twentieth lie in 13-word passages of test items."""
    found = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    hit = found.withColumn("n_hit", hit_words("hits")).where((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    return without_ids(docs, hit.select("doc_id"), "doc_id")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return secret_scan.redact_secrets(docs, secret_scan.learn_formats(docs))


def with_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
