"""Corpus jobs over a folder of tables: one function per job, each (spark, folder) -> DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm import (
    bpe,
    chat,
    contamination,
    language,
    near_duplicates,
    packing,
    pii,
    quality,
    spelling,
    substrings,
    suffixes,
    toxicity,
    whitening,
)

TOXIC_SCORE = 0.3
HELD_OUT_FOLD = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the 50-word passages that an earlier document holds."""
    kept = substrings.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the 200-byte strings that occur anywhere else."""
    kept = suffixes.remove_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary).drop("ids")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = language.fold(F.col("doc_id")) == HELD_OUT_FOLD
    model = language.fit(docs.where(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = language.fold(F.col("doc_id")) == HELD_OUT_FOLD
    model = toxicity.fit(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of each document; those labelled good are the trusted ones."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return quality.judge(_table(spark, folder, "documents"), good)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digest of each conversation as read back from its tokens and loss mask.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat.digest_conversations(chat.read_turns(chat.format_turns(conversations, vocabulary), vocabulary))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = contamination.benchmark_spans(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document by 4-word shingles, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def replace_personal_data(spark: SparkSession, folder: str, key: str = "surrogates") -> DataFrame:
    """Each document's text with surrogates for personal data and secrets; use a ``key`` of your own."""
    return pii.replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), key)


def group_spelling_variants(docs: DataFrame) -> DataFrame:
    """Usual spelling of every frequent word of the documents."""
    return spelling.group_variants(spelling.count_words(docs))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding, one row per vector and component."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
