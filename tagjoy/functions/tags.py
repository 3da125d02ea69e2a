"""Hashtag and result-line expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagjoy.functions.time import hour_label, utc_seconds_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtag_texts(entities) -> Column:
    """Texts of a status's hashtag entities, in order, repeats and nulls kept.

    Empty when the entities or their hashtag list is null.  Tags are never
    parsed from the post text, case-folded or trimmed.
    """
    texts = _col(entities).getField("hashtags").getField("text")
    return F.coalesce(texts, F.array().cast("array<string>"))


def present_tags(hashtags) -> Column:
    """The non-null elements of a tag array (null array gives null)."""
    return F.filter(_col(hashtags), lambda t: t.isNotNull())


def hour_hashtag_key(hour_ts, hashtag) -> Column:
    """Display key ``yyyy-MM-dd HH, tag`` of a tag in an hour."""
    return F.concat(hour_label(hour_ts), F.lit(", "), _col(hashtag))


def hourly_result_line(hour_ts, hashtag, count_smiles) -> Column:
    """Unquoted line ``yyyy-MM-dd HH:mm:ss, tag, score`` of an hourly result."""
    return F.concat(utc_seconds_text(hour_ts), F.lit(", "), _col(hashtag), F.lit(", "),
                    _col(count_smiles).cast("string"))


def report_line(hour_ts, hashtag, count_smiles) -> Column:
    """Unquoted line ``yyyy-MM-dd HH, tag, score`` of a sliding-window leader."""
    return F.concat(hour_label(hour_ts), F.lit(", "), _col(hashtag), F.lit(", "),
                    _col(count_smiles).cast("string"))
