"""The hourly job: top distinct ``:)`` scores per creation hour.

For each post that holds ``:)`` and is fresh - created at most an hour
before the clock of its batch - every tag makes a candidate ``(hour, tag,
score)``.  Equal candidates count once, so one tag can hold several places
with different scores.  Each hour keeps its best ``n`` candidates by score,
then tag in code-point order.

Plan shape: the filters and the explode run in one codegen stage; the
distinct is a hash aggregate with a map-side partial step; the per-hour
top-n is a window with a group limit on both sides of its shuffle, so each
map task sends at most ``n`` rows per hour whatever the hour's volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import smiles, tags, time
from tagjoy.operators import aggregates, dedup, filters, posts, ranking, windows
from tagjoy.plans import sqlparts as q
from tagjoy.sources import tables

TOP_N = 10
TRIGGER_SECONDS = 3600
HORIZON_SECONDS = 3600
# The clock of a one-table ranking: the end of the stored arrivals.
FIXED_CLOCK = dt.datetime(2026, 3, 12, 0, 0, 0, tzinfo=dt.timezone.utc)


def _clock_literal(clock) -> Column:
    if isinstance(clock, Column):
        return clock
    if isinstance(clock, dt.datetime):
        if clock.tzinfo is None:
            raise ValueError("clock must be time-zone aware")
        micros = int(clock.timestamp()) * 1_000_000 + clock.microsecond
        return F.timestamp_micros(F.lit(micros))
    raise TypeError("clock must be a datetime or a Column")


def smile_candidates(posts_df: DataFrame, clock=None, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Tag rows of smiling posts with a usable creation time, scored by ``:)``.

    With ``clock`` (a column name, column or aware datetime) only fresh posts
    are kept.  Adds ``created_ts``, ``hour_ts``, ``hashtag``, ``count_smiles``.
    """
    df = filters.smile_filter(posts_df)
    df = filters.usable_created_filter(posts.with_created(df))
    if clock is not None:
        clock_col = F.col(clock) if isinstance(clock, str) else _clock_literal(clock)
        df = filters.freshness_filter(df, clock_col, horizon_seconds)
    df = posts.explode_tags(df)
    return df.withColumn("count_smiles", smiles.count_text_smiles("text"))


def rank_distinct_scores(candidates: DataFrame, keys=("hour_ts",), n: int = TOP_N,
                         rank_col: str | None = None) -> DataFrame:
    """Per group of ``keys``, the ``n`` best distinct ``(hashtag, count_smiles)``."""
    distinct = aggregates.distinct_scores(candidates, keys)
    return ranking.top_n_per_group(distinct, list(keys), [F.desc("count_smiles"), F.asc("hashtag")], n, rank_col)


def with_line(df: DataFrame) -> DataFrame:
    """Add the unquoted result line ``yyyy-MM-dd HH:mm:ss, tag, score``."""
    return df.withColumn("line", tags.hourly_result_line("hour_ts", "hashtag", "count_smiles"))


def hourly_ranking(posts_df: DataFrame, clock=FIXED_CLOCK, n: int = TOP_N) -> DataFrame:
    """Rank one table of posts as a single batch against a fixed clock."""
    ranked = rank_distinct_scores(smile_candidates(posts_df, clock), ("hour_ts",), n)
    return with_line(ranked).select("hour_ts", "hashtag", "count_smiles", "line")


def hourly_replay(posts_df: DataFrame, trigger_seconds: int = TRIGGER_SECONDS, n: int = TOP_N) -> DataFrame:
    """Rank every trigger batch of a stored table on its own, as the stream would.

    A batch holds arrivals in ``[batch_end - trigger, batch_end)`` and judges
    freshness against ``batch_end``.
    """
    batched = windows.with_batch_end(posts_df, trigger_seconds)
    ranked = rank_distinct_scores(smile_candidates(batched, "batch_end"), ("batch_end", "hour_ts"), n)
    return with_line(ranked).select("batch_end", "hour_ts", "hashtag", "count_smiles", "line")


def deduped_replay(statuses_df: DataFrame, trigger_seconds: int = TRIGGER_SECONDS, n: int = TOP_N) -> DataFrame:
    """The replay over statuses with redeliveries removed: each status enters
    only the batch of its first delivery."""
    first = dedup.first_deliveries(statuses_df)
    return hourly_replay(posts.status_to_post(first), trigger_seconds, n).drop("line")


# --- jobs over a folder of tables -------------------------------------------

def hourly_smile_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly ranking of all stored posts as one batch, clock at the end of the data."""
    return hourly_ranking(tables.tagged_posts(spark, folder))


def hourly_smile_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly job replayed over the stored posts, one ranking per hour of arrivals."""
    return hourly_replay(tables.tagged_posts(spark, folder))


def deduped_hourly_smile_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly replay over statuses, each status counted at its first delivery only."""
    return deduped_replay(tables.statuses(spark, folder))


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(text, hashtag, hour_ts)`` of smiling posts, no freshness limit."""
    return aggregates.distinct_posts(smile_candidates(tables.tagged_posts(spark, folder)))


def distinct_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(hour_ts, hashtag, count_smiles)`` of smiling posts."""
    return aggregates.distinct_scores(smile_candidates(tables.tagged_posts(spark, folder)))


def rank_within_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct score row numbered within its hour, best first."""
    distinct = aggregates.distinct_scores(smile_candidates(tables.tagged_posts(spark, folder)))
    numbered = ranking.number_within_group(distinct, ["hour_ts"], [F.desc("count_smiles"), F.asc("hashtag")], "rn")
    return numbered.withColumn("rn", F.col("rn").cast("int"))


def top_n_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best distinct scores per creation hour, no freshness limit."""
    return rank_distinct_scores(smile_candidates(tables.tagged_posts(spark, folder)))


def format_result_line(spark: SparkSession, folder: str) -> DataFrame:
    """The top rows per hour rendered as unquoted result lines."""
    return with_line(top_n_per_hour(spark, folder))


def result_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct hours each replayed batch produced."""
    return (hourly_smile_replay(spark, folder).groupBy("batch_end")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("hour_ts").alias("n_hours")))


def hourly_smile_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best distinct ``:)`` scores per language and creation hour."""
    cands = smile_candidates(filters.known_language_filter(tables.tagged_posts(spark, folder)))
    return rank_distinct_scores(cands, ("lang", "hour_ts")).select("lang", "hour_ts", "hashtag", "count_smiles")


def daily_smile_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best distinct ``:)`` scores per UTC creation day."""
    cands = smile_candidates(tables.tagged_posts(spark, folder)).withColumn("day", time.utc_date("created_ts"))
    return rank_distinct_scores(cands, ("day",)).select("day", "hashtag", "count_smiles")


# --- DuckDB check SQL (over the stored tables) ---- --------------------------

_CANDIDATES_SQL = f"""
  SELECT p.*, {q.hour_of('created_ts')} AS hour_ts, {q.batch_end_of('arrival_ts')} AS batch_end,
         {q.TEXT_SMILES} AS count_smiles, t.hashtag
  FROM (SELECT *, {q.CREATED_TS} AS created_ts FROM tagged_posts WHERE contains(text, ':)')) p,
       unnest(p.hashtags) AS t(hashtag)
  WHERE p.created_ts IS NOT NULL AND t.hashtag IS NOT NULL"""

HOURLY_SMILE_RANKING_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
d AS (SELECT DISTINCT hour_ts, hashtag, count_smiles FROM c
      WHERE created_ts >= TIMESTAMPTZ '2026-03-11 23:00:00+00')
SELECT hour_ts, hashtag, count_smiles,
       strftime(hour_ts, '%Y-%m-%d %H:%M:%S') || ', ' || hashtag || ', ' || count_smiles AS line
FROM d
QUALIFY row_number() OVER (PARTITION BY hour_ts ORDER BY count_smiles DESC, hashtag) <= 10
"""

def replay_sql(posts_sql: str = "tagged_posts") -> str:
    """The hourly replay over a posts relation."""
    return HOURLY_SMILE_REPLAY_SQL.replace("FROM tagged_posts WHERE", f"FROM {posts_sql} WHERE")


HOURLY_SMILE_REPLAY_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
d AS (SELECT DISTINCT batch_end, hour_ts, hashtag, count_smiles FROM c
      WHERE epoch_us(created_ts) >= epoch_us(batch_end) - 3600000000)
SELECT batch_end, hour_ts, hashtag, count_smiles,
       strftime(hour_ts, '%Y-%m-%d %H:%M:%S') || ', ' || hashtag || ', ' || count_smiles AS line
FROM d
QUALIFY row_number() OVER (PARTITION BY batch_end, hour_ts ORDER BY count_smiles DESC, hashtag) <= 10
"""

DEDUPED_HOURLY_SMILE_REPLAY_SQL = f"""
WITH s AS (SELECT * FROM statuses QUALIFY arrival_ts = min(arrival_ts) OVER (PARTITION BY status_id)),
c AS (
  SELECT {q.hour_of('created_ts')} AS hour_ts, {q.batch_end_of('arrival_ts')} AS batch_end,
         {q.TEXT_SMILES} AS count_smiles, created_ts, t.hashtag
  FROM (SELECT *, {q.CREATED_TS} AS created_ts FROM s WHERE contains(text, ':)')) p,
       unnest(list_transform(p.entities.hashtags, lambda e: e.text)) AS t(hashtag)
  WHERE created_ts IS NOT NULL AND t.hashtag IS NOT NULL),
d AS (SELECT DISTINCT batch_end, hour_ts, hashtag, count_smiles FROM c
      WHERE epoch_us(created_ts) >= epoch_us(batch_end) - 3600000000)
SELECT * FROM d
QUALIFY row_number() OVER (PARTITION BY batch_end, hour_ts ORDER BY count_smiles DESC, hashtag) <= 10
"""

DISTINCT_SCORES_SQL = f"""
WITH c AS ({_CANDIDATES_SQL})
SELECT DISTINCT hour_ts, hashtag, count_smiles FROM c
"""

DISTINCT_POSTS_SQL = f"""
WITH c AS ({_CANDIDATES_SQL})
SELECT DISTINCT text, hashtag, hour_ts FROM c
"""

TOP_N_PER_HOUR_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}), d AS (SELECT DISTINCT hour_ts, hashtag, count_smiles FROM c)
SELECT * FROM d
QUALIFY row_number() OVER (PARTITION BY hour_ts ORDER BY count_smiles DESC, hashtag) <= 10
"""

RANK_WITHIN_HOUR_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}), d AS (SELECT DISTINCT hour_ts, hashtag, count_smiles FROM c)
SELECT *, CAST(row_number() OVER (PARTITION BY hour_ts ORDER BY count_smiles DESC, hashtag) AS INTEGER) AS rn FROM d
"""

FORMAT_RESULT_LINE_SQL = f"""
SELECT *, strftime(hour_ts, '%Y-%m-%d %H:%M:%S') || ', ' || hashtag || ', ' || count_smiles AS line
FROM ({TOP_N_PER_HOUR_SQL})
"""

RESULT_COUNT_SQL = f"""
SELECT batch_end, count(*) AS n_rows, count(DISTINCT hour_ts) AS n_hours
FROM ({HOURLY_SMILE_REPLAY_SQL}) GROUP BY batch_end
"""

HOURLY_SMILE_BY_LANG_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
d AS (SELECT DISTINCT lang, hour_ts, hashtag, count_smiles FROM c WHERE lang IS NOT NULL)
SELECT * FROM d
QUALIFY row_number() OVER (PARTITION BY lang, hour_ts ORDER BY count_smiles DESC, hashtag) <= 10
"""

DAILY_SMILE_RANKING_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}),
d AS (SELECT DISTINCT {q.date_of('created_ts')} AS day, hashtag, count_smiles FROM c)
SELECT * FROM d
QUALIFY row_number() OVER (PARTITION BY day ORDER BY count_smiles DESC, hashtag) <= 10
"""
