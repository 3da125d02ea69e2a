"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage takes all documents that the one before kept and returns a table with the
same columns, until the last returns ids.  Stages that drop documents go by doc_id.
Rows that repeat an id are one document: it goes if any of them holds a benchmark
passage, but stays if any of them has a language or is the one its group keeps.  Rows
without an id are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.llm import contamination, languages, personal, pieces, simhash
from tagjoy.session import new_run_dir
from tagjoy.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without letters.

    If no row names a language there is none to learn, and the letters alone decide.
    """
    profiles = languages.learn_profiles(docs)
    if profiles.languages:
        found = languages.identify_languages(docs, profiles).select("doc_id", (F.col("lang_pred") == "und").alias("unknown"))
    else:
        found = docs.select("doc_id", (~F.coalesce("text", F.lit("")).rlike(r"\p{L}")).alias("unknown"))
    return _without(docs, found.groupBy("doc_id").agg(F.every("unknown").alias("none")).where("none"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, shingle=4, max_bits=4)
    return _without(docs, groups.groupBy("doc_id").agg(F.max("component_id").alias("group")).where("group < doc_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    index = contamination.build_index(docs, new_run_dir(spark, "index"))
    found = contamination.search(index, read_table(spark, sf_dir, "benchmark"), window=10)
    return _without(docs, found.where(F.size("hits") > 0))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count characters anew."""
    found = personal.find_personal_data(docs)
    cleaned = found.withColumn("text", personal.redacted("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("encoding", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a table that the next stage reads."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
