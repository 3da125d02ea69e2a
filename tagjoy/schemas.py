"""Record types and the projections onto them.

A *status* is the nested record a post stream delivers; a *post* is the
narrow record the rankings need.  Schemas are declared, never inferred, so
that streams and batch reads agree on types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

HASHTAG_ENTITY = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

# A landed status, one row per delivery.
STATUS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG_ENTITY))])),
    T.StructField("user", USER),
    T.StructField("source", T.StringType()),
    T.StructField("repost_of_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# A raw stream message as landed, one JSON text per line.
STATUS_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# When each delivery of a status reached a collector and then the landing folder.
LANDING = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
])

# The fields of a stream message that the jobs read.  ``id`` must be a JSON
# integer; a string or fractional id fails to parse and leaves it null.
JSON_STATUS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG_ENTITY))])),
])

# The post record handed to the hourly ranking.
POST = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.StringType()),
])

# The full post, as narrowed from a status or stored in ``tagged_posts``.
FULL_POST = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# One hourly result row.
HOURLY_RESULT = T.StructType([
    T.StructField("hour_ts", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("count_smiles", T.LongType()),
])


def _require_fields(df: DataFrame, names: list[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"table lacks field(s) {missing}; has {df.columns}")


def select_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``'s fields, in the schema's order, cast by name.

    A missing field is an error rather than a null column.
    """
    _require_fields(df, schema.fieldNames())
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def select_sorted_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``'s fields with columns in descending name order."""
    names = sorted(schema.fieldNames(), reverse=True)
    _require_fields(df, names)
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[df[n].cast(types[n]).alias(n) for n in names])
