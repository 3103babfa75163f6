"""The training-text operators applied to the tables of a folder, each over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropline.llm import decontamination, filter_audit, language_id, lm_scoring, near_dedup, pieces, secret_scan, substring_dedup, token_counts, token_records, toxicity, vector_search
from dropline.session import scratch_path
from dropline.sources.tables import read_table

END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens as binary records and report each record as read back."""
    target = scratch_path(spark, "token-records")
    token_records.write_records(read_table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_records.read_records(spark, target) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents of whose words at least a twentieth lie in 13-word passages of test items."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", hit_words("hits").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def hit_words(spans: str) -> Column:
    """Number of words in an array of word spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count the credentials in every document and list where they are."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.learn_formats(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
    fixed = F.filter("secrets", lambda x: x["kind"] != "format")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them restores its text."""
    found = pieces.encode_and_verify(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumn("n_pieces", F.size("piece_ids"))


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the checksum of its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a tagger that never saw the labels of one third of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    tagger = toxicity.learn_tagger(docs, labels.where(fold("doc_id", 3) != 1))
    return toxicity.score_documents(docs, tagger).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of 4-word shingles overlap by at least four fifths; keep the first of each group."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"), n=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 50-word passage that an earlier document has, and report what is left of each document."""
    found = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    profiles = language_id.learn_profiles(docs.where(fold("doc_id", 5) != 0))
    return language_id.identify_languages(docs, profiles).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document than a model of all.

    One fifth of the labels is held out, so the score can be compared with them.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = labels.where((F.col("quality") == 1) & (fold("doc_id", 5) != 0))
    return lm_scoring.score_documents(docs, good).withColumn("held_out", fold("doc_id", 5) == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten rows at the smallest angle, for every twentieth row against all rows."""
    units = vector_search.unit_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.nearest_vectors(units, units.where("id % 20 = 0"), 10).withColumnRenamed("id", "vec_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it is over the limit of a context of 512."""
    found = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each language, in every order of the five."""
    return filter_audit.filter_interactions(filter_audit.failure_patterns(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))
