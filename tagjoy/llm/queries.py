"""Each corpus operator applied to a whole stored table, as a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.llm import collocations, contamination, languages, mixing, passages, personal, pieces, quality, simhash, tokencounts, urlrules
from tagjoy.session import new_run_dir
from tagjoy.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one in runs of 13 words, and a digest of the rest."""
    kept = passages.remove_repeated_passages(read_table(spark, folder, "documents"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document: four-word shingles, at most four differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a run of ten words of a benchmark item, and the items they come from."""
    index = contamination.build_index(read_table(spark, folder, "documents"), new_run_dir(spark, "index"))
    found = contamination.search(index, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return tokencounts.count_tokens(read_table(spark, folder, "documents"), tokencounts.read_ranks())


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and a digest of the text decoded from them."""
    model = pieces.read_model()
    decoded = pieces.decode_texts(pieces.encode_texts(read_table(spark, folder, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


#: Rules for the crawl: which hosts and sections of them to keep.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlrules.judge_urls(read_table(spark, folder, "pages"), rules)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; the others are held out."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = languages.learn_profiles(docs.where("NOT held_out"))
    found = languages.identify_languages(docs, profiles)
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
                        "lang_pred", "score")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels of four fifths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = quality.measure(read_table(spark, folder, "documents")).checkpoint()
    ranking = quality.learn_ranking(measured.where(~held_out), read_table(spark, folder, "labels"))
    scored = measured.select("doc_id", held_out.alias("held_out"), quality.quality_score(ranking, 0.3).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and places by strict rules, and all places found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs)
    strict = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter(strict, lambda s: s["kind"] == kind)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that favours some sources and repeats none more than twice."""
    laid = mixing.lay_out(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mixing.words_taken(laid, mixing.mix(laid)).select("doc_id", "size", "source_size", "target", "taken")


def phrases_of_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"), longest=3, least=10, top=2000)
