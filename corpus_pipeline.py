"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor left and the table folder, and
returns a DataFrame.  ``run`` writes each result as Parquet below the shared checkpoint
folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.llm import credentials, language, lines, neardup, packing
from graphloom.llm.queries import tokenizer_file


def _with_text(docs: DataFrame) -> DataFrame:
    """Documents whose text has changed, with its new length."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put every document's language in ``lang``; documents without a letter go."""
    language_of = language.language_of(language.learn_profiles(docs))
    return docs.withColumn("lang", language_of(F.col("text"))["lang_pred"]).where(
        F.col("lang") != language.UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of repeated lines."""
    return _with_text(lines.drop_repeated_lines(docs, lines.repeated_lines(docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 per cent of its shingles."""
    kept = neardup.near_duplicates(docs, percent=80).where("kept").select("doc_id").distinct().alias("kept")
    return docs.alias("docs").join(kept, F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id")), "left_semi")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential by a mark."""
    found = credentials.find_secrets(docs, credentials.learn_ratios(credentials.label_strings(docs)))
    masked = credentials.mask_secrets(F.col("document.text"), F.col("spans"))
    return _with_text(found.select(*(
        masked.alias("text") if c == "text" else F.col(f"document.`{c}`") for c in docs.columns))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = workspace.new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
