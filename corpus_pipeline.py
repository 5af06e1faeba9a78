"""From raw documents to packed training sequences, in stages.

Each stage is a function of (spark, docs, folder) and works on what its
predecessor kept.  ``run`` writes every stage's result to the shared folder
and reads it back, so a stage that fails can start again from its input.

Documents need ``doc_id`` (unique integers), ``text``, ``lang`` and ``n_chars``;
further columns are passed on up to the last stage.  Documents whose text is
null, empty or without letters go in the first stage.  An empty table gives an
empty result.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm import contamination, language, near_duplicates, packing, pii
from candleworks.llm.scratch import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language; fill in the language where it is missing.

    A null or empty text is in none.  If the corpus names no language to learn
    from, every text with a letter is kept, as of unknown language.
    """
    model = language.fit(docs)
    # Only a text without letters has score 0.
    spoken = F.col("score") > 0 if model.languages == [language.UNKNOWN] else F.col("lang_pred") != language.UNKNOWN
    found = language.predict(docs, model).where(spoken)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among the rejected ones.

    The ids are written first, so Spark knows their size when it plans the
    join and shuffles the texts only if the ids are too many to broadcast.
    """
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Texts without words, null ones included, are copies of nothing and stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    return without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text.

    Benchmark items without text match nothing; documents without text stay.
    """
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, contamination.benchmark_spans(docs, benchmark).where("contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates; a null text stays null."""
    clean = pii.replace_personal_data(docs, os.environ.get("SURROGATE_KEY", "surrogates"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences; a null text counts as empty."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_text", drop_benchmark_text),
    ("replace_personal_data", replace_personal_data),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
