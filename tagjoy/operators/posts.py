"""Narrowing, scoring and flattening posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagjoy.functions import smiles, tags, time


def status_to_post(statuses: DataFrame) -> DataFrame:
    """Narrow nested statuses to the post record.

    ``post_id`` is the status id; text, creation text and language are copied
    unchanged; ``hashtags`` are the entity texts in order (empty when the
    entities or their list are null).
    """
    return statuses.select(
        F.col("status_id").alias("post_id"),
        "text",
        tags.hashtag_texts("entities").alias("hashtags"),
        "created_at",
        "lang",
        "arrival_ts",
    )


def with_created(posts: DataFrame) -> DataFrame:
    """Add ``created_ts`` (null when the creation text is unusable) and ``hour_ts``."""
    return (posts
            .withColumn("created_ts", time.parse_created_at("created_at"))
            .withColumn("hour_ts", time.utc_hour_start("created_ts")))


def score_posts(posts: DataFrame) -> DataFrame:
    """Add the creation hour, its label and the emoji score to every post."""
    return (with_created(posts)
            .withColumn("hour_label", time.hour_label("hour_ts"))
            .withColumn("count_smiles", smiles.count_emoji_smiles("text")))


def explode_tags(posts: DataFrame, tag_col: str = "hashtags") -> DataFrame:
    """One row per non-null tag of each post, named ``hashtag``.

    Posts with a null or empty list vanish; a tag repeated within a post
    repeats.  The list column itself is dropped.
    """
    return (posts
            .withColumn("hashtag", F.explode(tags.present_tags(tag_col)))
            .drop(tag_col))


def explode_tag_positions(posts: DataFrame, tag_col: str = "hashtags") -> DataFrame:
    """One row per element of each post's tag list with its 0-based ``pos``.

    Null elements are kept as null tags; null or empty lists give no row.
    """
    return posts.select("*", F.posexplode(tag_col).alias("pos", "hashtag")).drop(tag_col)
