"""Per-post queries: the filters, scores and renderings the jobs are built from,
each run over a whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy import schemas
from tagjoy.functions import smiles, tags, time
from tagjoy.operators import filters, posts, windows
from tagjoy.plans import sqlparts as q
from tagjoy.sources import tables


def keyword_matches(statuses_df: DataFrame, terms: DataFrame) -> DataFrame:
    """For each job of ``terms (job, term)``, the statuses whose text holds any of its terms, ignoring case.

    A status matching several terms of a job appears once for that job.  The
    subscriptions become one value that every task gets, so the statuses are
    read once however many jobs and terms there are.
    """
    by_job = terms.groupBy("job").agg(F.collect_set(F.lower("term")).alias("terms"))
    jobs = by_job.agg(F.collect_list(F.struct("job", "terms"))).scalar()
    matched = F.filter("_jobs", lambda j: F.exists(j["terms"], lambda term: F.contains(F.col("_text"), term)))
    lowered = statuses_df.select("status_id", "arrival_ts", F.lower("text").alias("_text"), jobs.alias("_jobs"))
    return lowered.select(F.explode(matched).alias("j"), "status_id", "arrival_ts").select(
        "j.job", "status_id", "arrival_ts")


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses each job's stream subscription would deliver."""
    return keyword_matches(tables.statuses(spark, folder), tables.read_table(spark, folder, "track_terms"))


def language_filter(spark: SparkSession, folder: str) -> DataFrame:
    """English posts only (``lang`` exactly ``en``)."""
    return filters.language_filter(tables.tagged_posts(spark, folder)).select("post_id", "lang", "arrival_ts")


def smile_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose text holds ``:)``."""
    return filters.smile_filter(tables.tagged_posts(spark, folder)).select("post_id", "text", "arrival_ts")


def freshness_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts created at most an hour before the end of their 3600 s arrival batch."""
    df = windows.with_batch_end(posts.with_created(tables.tagged_posts(spark, folder)), 3600)
    return filters.freshness_filter(df, "batch_end", 3600).select("post_id", "batch_end", "created_ts")


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Creation hour, its label and the emoji score of every post."""
    return posts.score_posts(tables.tagged_posts(spark, folder)).select(
        "post_id", "hour_ts", "hour_label", "count_smiles")


def positive_score_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with at least one smile emoji."""
    scored = tables.tagged_posts(spark, folder).select("post_id", smiles.count_emoji_smiles("text").alias("count_smiles"))
    return filters.positive_score_filter(scored)


def explode_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag element of each post, with its position."""
    df = tables.tagged_posts(spark, folder).select("post_id", "hashtags", "arrival_ts")
    return posts.explode_tag_positions(df).select("post_id", "pos", "hashtag", "arrival_ts")


def count_text_smiles(spark: SparkSession, folder: str) -> DataFrame:
    """``:)`` count of every post."""
    return tables.tagged_posts(spark, folder).select("post_id", smiles.count_text_smiles("text").alias("count_smiles"))


def count_emoji_smiles(spark: SparkSession, folder: str) -> DataFrame:
    """Smile emoji count of every post."""
    return tables.tagged_posts(spark, folder).select("post_id", smiles.count_emoji_smiles("text").alias("count_smiles"))


def hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """UTC creation hour of every post."""
    df = tables.tagged_posts(spark, folder)
    return df.select("post_id", time.utc_hour_start(time.parse_created_at("created_at")).alias("hour_ts"))


def hour_label(spark: SparkSession, folder: str) -> DataFrame:
    """UTC creation hour of every post as ``yyyy-MM-dd HH``."""
    df = tables.tagged_posts(spark, folder)
    return df.select("post_id", time.hour_label(time.parse_created_at("created_at")).alias("hour_label"))


def hour_hashtag_key(spark: SparkSession, folder: str) -> DataFrame:
    """Display key ``yyyy-MM-dd HH, tag`` of every tag of every post with a usable time."""
    df = posts.explode_tags(filters.usable_created_filter(posts.with_created(tables.tagged_posts(spark, folder))))
    return df.select("post_id", "hashtag", tags.hour_hashtag_key("hour_ts", "hashtag").alias("key"))


def status_to_post(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses narrowed to the post record."""
    return tables.posts_from_statuses(spark, folder)


def select_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts projected onto the post record ``(text, hashtags, created_at)``."""
    return schemas.select_schema(tables.tagged_posts(spark, folder), schemas.POST)


def select_sorted_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts projected onto the full post with columns in descending name order."""
    return schemas.select_sorted_schema(tables.tagged_posts(spark, folder), schemas.FULL_POST)


def hashtag_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Entity tag texts of every status, in order, and their number."""
    df = tables.statuses(spark, folder).select("status_id", tags.hashtag_texts("entities").alias("hashtags"))
    return df.withColumn("n_tags", F.size("hashtags"))


def format_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Creation instant of every status re-rendered as ISO-8601 UTC text."""
    df = tables.statuses(spark, folder)
    return df.select("status_id", time.format_created_at("created_at").alias("created_utc"))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Creation instant of every status, null when its text is unusable."""
    df = tables.statuses(spark, folder)
    return df.select("status_id", "created_at", time.parse_created_at("created_at").alias("created_ts"))


def per_batch_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Size and arrival span of every non-empty 3600 s arrival batch."""
    df = windows.with_batch_end(tables.tagged_posts(spark, folder), 3600)
    return df.groupBy("batch_end").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("post_id").alias("n_posts"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))


# --- DuckDB check SQL (over the stored tables) ---- --------------------------

KEYWORD_FILTER_SQL = """
SELECT j.job, s.status_id, s.arrival_ts
FROM statuses s, (SELECT DISTINCT job FROM track_terms) j
WHERE EXISTS (SELECT 1 FROM track_terms t WHERE t.job = j.job AND contains(lower(s.text), lower(t.term)))
"""

LANGUAGE_FILTER_SQL = "SELECT post_id, lang, arrival_ts FROM tagged_posts WHERE lang = 'en'"

SMILE_FILTER_SQL = "SELECT post_id, text, arrival_ts FROM tagged_posts WHERE contains(text, ':)')"

FRESHNESS_FILTER_SQL = f"""
SELECT post_id, batch_end, created_ts FROM (
  SELECT post_id, {q.batch_end_of('arrival_ts')} AS batch_end, {q.utc_of(q.CREATED_TS)} AS created_ts
  FROM tagged_posts)
WHERE created_ts >= batch_end - INTERVAL 1 HOUR
"""

SCORE_POSTS_SQL = f"""
SELECT post_id, hour_ts, strftime(hour_ts, '%Y-%m-%d %H') AS hour_label, count_smiles FROM (
  SELECT post_id, {q.hour_of(q.CREATED_TS)} AS hour_ts, {q.EMOJI_SMILES} AS count_smiles FROM tagged_posts)
"""

POSITIVE_SCORE_FILTER_SQL = f"""
SELECT post_id, {q.EMOJI_SMILES} AS count_smiles FROM tagged_posts WHERE {q.EMOJI_SMILES} > 0
"""

EXPLODE_HASHTAGS_SQL = """
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, hashtags[i] AS hashtag, arrival_ts
FROM tagged_posts, range(1, len(hashtags) + 1) AS r(i)
"""

COUNT_TEXT_SMILES_SQL = f"SELECT post_id, {q.TEXT_SMILES} AS count_smiles FROM tagged_posts"

COUNT_EMOJI_SMILES_SQL = f"SELECT post_id, {q.EMOJI_SMILES} AS count_smiles FROM tagged_posts"

HOUR_BUCKET_SQL = f"SELECT post_id, {q.hour_of(q.CREATED_TS)} AS hour_ts FROM tagged_posts"

HOUR_LABEL_SQL = f"SELECT post_id, strftime({q.hour_of(q.CREATED_TS)}, '%Y-%m-%d %H') AS hour_label FROM tagged_posts"

HOUR_HASHTAG_KEY_SQL = f"""
SELECT post_id, t.hashtag, strftime({q.hour_of('created_ts')}, '%Y-%m-%d %H') || ', ' || t.hashtag AS key
FROM (SELECT *, {q.CREATED_TS} AS created_ts FROM tagged_posts) p, unnest(p.hashtags) AS t(hashtag)
WHERE created_ts IS NOT NULL AND t.hashtag IS NOT NULL
"""

STATUS_TO_POST_SQL = """
SELECT status_id AS post_id, text, coalesce(list_transform(entities.hashtags, lambda e: e.text), []) AS hashtags,
       created_at, lang, arrival_ts
FROM statuses
"""

SELECT_SCHEMA_SQL = "SELECT text, hashtags, created_at FROM tagged_posts"

SELECT_SORTED_SCHEMA_SQL = "SELECT text, post_id, lang, hashtags, created_at, arrival_ts FROM tagged_posts"

HASHTAG_TEXTS_SQL = """
SELECT status_id, h AS hashtags, CAST(len(h) AS INTEGER) AS n_tags
FROM (SELECT status_id, coalesce(list_transform(entities.hashtags, lambda e: e.text), []) AS h FROM statuses)
"""

PARSE_CREATED_AT_SQL = f"SELECT status_id, created_at, {q.utc_of(q.CREATED_TS)} AS created_ts FROM statuses"

PER_BATCH_APPLY_SQL = f"""
SELECT {q.batch_end_of('arrival_ts')} AS batch_end, count(*) AS n_rows, count(DISTINCT post_id) AS n_posts,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM tagged_posts GROUP BY 1
"""

FORMAT_CREATED_AT_SQL = f"""
SELECT status_id,
       CASE WHEN us IS NOT NULL THEN
         strftime(make_timestamp(us), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN us % 1000000 = 0 THEN ''
                 WHEN us % 1000 = 0 THEN '.' || lpad(CAST((us % 1000000) // 1000 AS VARCHAR), 3, '0')
                 ELSE '.' || lpad(CAST(us % 1000000 AS VARCHAR), 6, '0') END
         || 'Z' END AS created_utc
FROM (SELECT status_id, epoch_us({q.CREATED_TS}) AS us FROM statuses)
"""
