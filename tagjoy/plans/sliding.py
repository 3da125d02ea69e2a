"""The sliding job: first emoji score per (hour, tag) over arrival windows.

English posts are scored by smile emoji; zero scores are dropped *before*
any reduction, so a zero never becomes a key's score.  Within each window,
a key ``(creation hour, tag)`` takes the score of its earliest-arriving
post (least arrival time, then post id) - never a sum or a maximum - so a
key's score may change once its first post slides out of the window.  Each
window keeps its best ``n`` keys by score, then hour, then tag.

Plan shape: rows are reduced per pane (``gcd(length, slide)`` seconds) with
a map-side partial aggregate, only the pane results fan out to the
``length / slide`` windows containing them, and the per-window top-n uses a
group limit on both sides of its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagjoy.functions import tags
from tagjoy.operators import aggregates, filters, posts, ranking, windows
from tagjoy.plans import sqlparts as q
from tagjoy.sources import tables

TOP_N = 10
WINDOW_SECONDS = 3600
SLIDE_SECONDS = 600
LANG = "en"


def emoji_rows(posts_df: DataFrame, lang: str | None = LANG) -> DataFrame:
    """Tag rows of posts in ``lang`` (any known language when None) with a usable
    creation time and a positive emoji score."""
    if lang is None:
        df = filters.known_language_filter(posts_df)
    else:
        df = filters.language_filter(posts_df, lang)
    df = filters.usable_created_filter(posts.score_posts(df))
    df = filters.positive_score_filter(df)
    return posts.explode_tags(df)


def sliding_keys(posts_df: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS,
                 id_col: str = "post_id") -> DataFrame:
    """Every key of every window with its first score (no ranking)."""
    return windows.sliding_first_score(emoji_rows(posts_df), length_s, slide_s, id_col=id_col)


def rank_windows(keys_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per window, the ``n`` best keys by score, then hour, then tag; ``rank`` from 1."""
    ranked = ranking.top_n_per_group(
        keys_df, ["window_end"], [F.desc("count_smiles"), F.asc("hour_ts"), F.asc("hashtag")], n, "rank")
    return ranked.select("window_end", "rank", "hour_ts", "hashtag", "count_smiles")


def sliding_ranking(posts_df: DataFrame, length_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS,
                    n: int = TOP_N) -> DataFrame:
    """The ranked leaders of every sliding window of a stored table."""
    return rank_windows(sliding_keys(posts_df, length_s, slide_s), n)


def report_rows(ranked: DataFrame) -> DataFrame:
    """Report lines ``yyyy-MM-dd HH, tag, score`` per ranked row, with the window's row count.

    The ranked rows are already hash-partitioned by ``window_end``, so the
    count over that partition adds no shuffle.
    """
    per_window = Window.partitionBy("window_end")
    return ranked.select("window_end", "rank",
                         tags.report_line("hour_ts", "hashtag", "count_smiles").alias("line"),
                         F.count(F.lit(1)).over(per_window).alias("n_rows"))


def leader_changes(ranked: DataFrame, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Each window's leader and whether it differs from the previous slide's.

    The previous window is found by an equi-join on ``window_end - slide``,
    one row per window on each side, so no single task sees all windows.
    """
    leaders = ranked.where(F.col("rank") == 1).select("window_end", "hour_ts", "hashtag", "count_smiles")
    prev = leaders.select(F.timestamp_add("SECOND", F.lit(slide_s), "window_end").alias("window_end"),
                          F.col("hour_ts").alias("prev_hour"), F.col("hashtag").alias("prev_tag"))
    joined = leaders.join(prev, "window_end", "left")
    changed = (F.col("prev_hour").isNull()
               | ~F.col("prev_hour").eqNullSafe(F.col("hour_ts"))
               | ~F.col("prev_tag").eqNullSafe(F.col("hashtag")))
    return joined.select("window_end", "hour_ts", "hashtag", "count_smiles", changed.alias("changed"))


def score_changes(keys_df: DataFrame, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Keys whose first score differs from the previous window's, when present in both."""
    prev = keys_df.select(F.timestamp_add("SECOND", F.lit(slide_s), "window_end").alias("window_end"),
                          "hour_ts", "hashtag", F.col("count_smiles").alias("prev_score"))
    return (keys_df.join(prev, ["window_end", "hour_ts", "hashtag"])
            .where(F.col("prev_score") != F.col("count_smiles"))
            .select("window_end", "hour_ts", "hashtag", "prev_score", "count_smiles"))


# --- jobs over a folder of tables -------------------------------------------

def sliding_emoji_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Leaders of every 3600 s arrival window sliding by 600 s over the stored posts."""
    return sliding_ranking(tables.tagged_posts(spark, folder))


def sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """First score of every key in every 3600 s window sliding by 600 s."""
    return sliding_keys(tables.tagged_posts(spark, folder)).drop("first_post_id")


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """First score of every key in every 600 s tumbling window."""
    return sliding_keys(tables.tagged_posts(spark, folder), 600, 600).drop("first_post_id")


def independent_slide(spark: SparkSession, folder: str) -> DataFrame:
    """First score of every key in 300 s windows sliding by 150 s."""
    return sliding_keys(tables.tagged_posts(spark, folder), 300, 150).drop("first_post_id")


def first_score_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """First score, first post and row count of every key over the whole table."""
    return aggregates.first_score_per_key(emoji_rows(tables.tagged_posts(spark, folder)))


def sort_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """All keys numbered by score, then hour, then tag (distributed global rank)."""
    keys = first_score_per_key(spark, folder).select("hour_ts", "hashtag", "count_smiles")
    ranked = ranking.global_rank(keys, [F.desc("count_smiles"), F.asc("hour_ts"), F.asc("hashtag")])
    return ranked.select("rank", "hour_ts", "hashtag", "count_smiles")


def top_n_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best keys of the whole table by first score."""
    keys = first_score_per_key(spark, folder).select("hour_ts", "hashtag", "count_smiles")
    top = ranking.global_top_n(keys, [F.desc("count_smiles"), F.asc("hour_ts"), F.asc("hashtag")], TOP_N)
    return top.select(F.col("rank").cast("long").alias("rank"), "hour_ts", "hashtag", "count_smiles")


def window_result_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many leaders, over how many hours, each window reported."""
    return (sliding_emoji_ranking(spark, folder).groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("hour_ts").alias("n_hours")))


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The leaders of each non-empty window as report lines, best first by ``rank``.

    The reports are also written - per UTC day, window by window, each best
    first - under the run's folder in the checkpoint root.
    """
    from tagjoy.session import new_run_dir
    from tagjoy.sinks import files
    rows = report_rows(sliding_emoji_ranking(spark, folder))
    files.write_window_reports(rows, f"{new_run_dir(spark, 'report_sink')}/reports")
    return rows


def window_leader_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's leader and whether the lead changed since the previous slide."""
    return leader_changes(sliding_emoji_ranking(spark, folder))


def sliding_emoji_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding ranking for every language: per window and language, the 10 best keys.

    Lets the moods of languages be compared window by window; the English
    rows equal the sliding job's own ranking.
    """
    rows = emoji_rows(tables.tagged_posts(spark, folder), lang=None)
    keys = windows.sliding_first_score(rows, WINDOW_SECONDS, SLIDE_SECONDS, keys=("lang", "hour_ts", "hashtag"))
    ranked = ranking.top_n_per_group(keys, ["window_end", "lang"],
                                     [F.desc("count_smiles"), F.asc("hour_ts"), F.asc("hashtag")], TOP_N, "rank")
    return ranked.select("window_end", "lang", "rank", "hour_ts", "hashtag", "count_smiles")


def first_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose first score changed since the previous slide."""
    return score_changes(sliding_window(spark, folder))


# --- DuckDB check SQL (over the stored tables) ---- --------------------------

def emoji_rows_sql(posts_sql: str = "tagged_posts") -> str:
    """Tag rows of English posts with a usable time and a positive emoji score, over a posts relation."""
    return f"""
  SELECT p.post_id, p.arrival_ts, p.count_smiles, p.created_ts, {q.hour_of('p.created_ts')} AS hour_ts, t.hashtag
  FROM (SELECT *, {q.CREATED_TS} AS created_ts, {q.EMOJI_SMILES} AS count_smiles
        FROM {posts_sql} WHERE lang = 'en') p,
       unnest(p.hashtags) AS t(hashtag)
  WHERE p.created_ts IS NOT NULL AND p.count_smiles > 0 AND t.hashtag IS NOT NULL"""


_EMOJI_ROWS_SQL = emoji_rows_sql()


def ranked_windows_sql(posts_sql: str = "tagged_posts", length_s: int = 3600, slide_s: int = 600) -> str:
    """The per-window top 10 keys by first emoji score, over a posts relation."""
    return f"""
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY count_smiles DESC, hour_ts, hashtag) AS INTEGER) AS rank,
       hour_ts, hashtag, count_smiles
FROM ({_windows_sql(length_s, slide_s, posts_sql)})
QUALIFY rank <= 10
"""


def _windows_sql(length_s: int, slide_s: int, posts_sql: str = "tagged_posts") -> str:
    n = length_s // slide_s
    step = slide_s * 1_000_000
    return f"""
WITH s AS ({emoji_rows_sql(posts_sql)})
SELECT make_timestamp((epoch_us(arrival_ts) // {step} + 1 + i) * {step}) AS window_end,
       hour_ts, hashtag, arg_min(count_smiles, (epoch_us(arrival_ts), post_id)) AS count_smiles
FROM s, range({n}) AS r(i) GROUP BY ALL
"""


SLIDING_WINDOW_SQL = _windows_sql(3600, 600)
TUMBLING_WINDOW_SQL = _windows_sql(600, 600)
INDEPENDENT_SLIDE_SQL = _windows_sql(300, 150)

SLIDING_EMOJI_RANKING_SQL = ranked_windows_sql()

FIRST_SCORE_PER_KEY_SQL = f"""
WITH s AS ({_EMOJI_ROWS_SQL})
SELECT hour_ts, hashtag,
       arg_min(count_smiles, (epoch_us(arrival_ts), post_id)) AS count_smiles,
       arg_min(post_id, (epoch_us(arrival_ts), post_id)) AS first_post_id,
       count(*) AS n_posts
FROM s GROUP BY ALL
"""

SORT_BY_SCORE_SQL = f"""
SELECT row_number() OVER (ORDER BY count_smiles DESC, hour_ts, hashtag) AS rank, hour_ts, hashtag, count_smiles
FROM ({FIRST_SCORE_PER_KEY_SQL})
"""

TOP_N_PER_WINDOW_SQL = f"SELECT * FROM ({SORT_BY_SCORE_SQL}) WHERE rank <= 10"

WINDOW_RESULT_COUNT_SQL = f"""
SELECT window_end, count(*) AS n_rows, count(DISTINCT hour_ts) AS n_hours
FROM ({SLIDING_EMOJI_RANKING_SQL}) GROUP BY window_end
"""

REPORT_SINK_SQL = f"""
SELECT window_end, rank, strftime(hour_ts, '%Y-%m-%d %H') || ', ' || hashtag || ', ' || count_smiles AS line,
       count(*) OVER (PARTITION BY window_end) AS n_rows
FROM ({SLIDING_EMOJI_RANKING_SQL})
"""

WINDOW_LEADER_CHANGES_SQL = f"""
WITH l AS (SELECT * FROM ({SLIDING_EMOJI_RANKING_SQL}) WHERE rank = 1)
SELECT l.window_end, l.hour_ts, l.hashtag, l.count_smiles,
       (p.window_end IS NULL OR p.hour_ts <> l.hour_ts OR p.hashtag <> l.hashtag) AS changed
FROM l LEFT JOIN l p ON p.window_end = l.window_end - INTERVAL 600 SECOND
"""

FIRST_SCORE_CHANGES_SQL = f"""
WITH w AS ({SLIDING_WINDOW_SQL})
SELECT w.window_end, w.hour_ts, w.hashtag, p.count_smiles AS prev_score, w.count_smiles
FROM w JOIN w p ON p.window_end = w.window_end - INTERVAL 600 SECOND
               AND p.hour_ts = w.hour_ts AND p.hashtag = w.hashtag
WHERE p.count_smiles <> w.count_smiles
"""

SLIDING_EMOJI_BY_LANG_SQL = f"""
WITH s AS (
  SELECT p.post_id, p.arrival_ts, p.count_smiles, p.lang, {q.hour_of('p.created_ts')} AS hour_ts, t.hashtag
  FROM (SELECT *, {q.CREATED_TS} AS created_ts, {q.EMOJI_SMILES} AS count_smiles
        FROM tagged_posts WHERE lang IS NOT NULL) p,
       unnest(p.hashtags) AS t(hashtag)
  WHERE p.created_ts IS NOT NULL AND p.count_smiles > 0 AND t.hashtag IS NOT NULL),
w AS (
  SELECT make_timestamp((epoch_us(arrival_ts) // 600000000 + 1 + i) * 600000000) AS window_end, lang,
         hour_ts, hashtag, arg_min(count_smiles, (epoch_us(arrival_ts), post_id)) AS count_smiles
  FROM s, range(6) AS r(i) GROUP BY ALL)
SELECT window_end, lang,
       CAST(row_number() OVER (PARTITION BY window_end, lang ORDER BY count_smiles DESC, hour_ts, hashtag) AS INTEGER)
         AS rank,
       hour_ts, hashtag, count_smiles
FROM w QUALIFY rank <= 10
"""
