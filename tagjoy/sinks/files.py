"""File sinks.

Writes happen on executors, one part file per task; nothing is gathered on
the driver.  Per-batch outputs go to their own ``batch=<id>`` sub-folder
written in overwrite mode, so a retried batch replaces exactly its own
earlier output and the folder as a whole only ever grows by appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagjoy.functions import time

# Options that keep any string value intact through a CSV round trip:
# quoting of commas, quotes and line breaks, no trimming of blanks, and an
# explicit null marker so that an empty string stays an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\x01null\x01",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Render timestamps as UTC ``yyyy-MM-dd HH:mm:ss`` and arrays as JSON for CSV."""
    cols = []
    for f in df.schema.fields:
        name = f.dataType.simpleString()
        if name == "timestamp":
            cols.append(time.utc_seconds_text(F.col(f.name)).alias(f.name))
        elif name.startswith("array") or name.startswith("struct") or name.startswith("map"):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV files with a header row in the given save mode."""
    writer = _csv_ready(df).write.mode(mode)
    for key, value in CSV_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv`` back with the given schema."""
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        if value is not None and key != "quoteAll":
            reader = reader.option(key, value)
    return reader.csv(path)


def write_batch_lines(lines: DataFrame, folder: str, batch_id, line_col: str = "line",
                      known_non_empty: bool = False) -> None:
    """Write one batch's lines under ``folder/batch=<id>``, replacing that batch only.

    The folder is created when missing.  An empty batch writes nothing.
    """
    out = lines.select(F.col(line_col).alias("value"))
    if not known_non_empty and out.isEmpty():
        return
    out.write.mode("overwrite").text(f"{folder.rstrip('/')}/batch={batch_id}")


def read_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of a per-batch text folder, with the batch each came from."""
    return spark.read.text(folder).select(F.col("batch").cast("string").alias("batch"),
                                          F.col("value").alias("line"))


def create_batch_table(spark: SparkSession, schema: str, folder: str) -> None:
    """Make sure that a table of batches exists, so that it can be read before its first row."""
    spark.createDataFrame([], f"{schema}, batch long").write.mode("append").partitionBy("batch").parquet(folder)


def write_batch_table(df: DataFrame, folder: str, batch_id) -> None:
    """Write one batch's rows as Parquet under ``folder/batch=<id>``, replacing that batch only."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def write_window_reports(report: DataFrame, folder: str) -> None:
    """Write one report per window: a file of its lines, best first, under ``day=<UTC day>/window=<HHmmss>``.

    ``report`` holds ``window_end``, ``rank`` and ``line``.  Each written line
    is ``<window end yyyy-MM-dd HH:mm:ss> | <line>``.  A window's few lines meet in one
    task; windows without lines have no report.
    """
    stamp = time.utc_seconds_text("window_end")
    (report.select(time.utc_date("window_end").alias("day"), F.translate(F.right(stamp, F.lit(8)), ":", "").alias("window"),
                   "rank", F.concat(stamp, F.lit(" | "), F.col("line")).alias("value"))
     .repartition("day", "window").sortWithinPartitions("day", "window", "rank")
     .select("day", "window", "value").write.mode("overwrite").partitionBy("day", "window").text(folder))


def read_window_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines written by ``write_window_reports`` with their window end."""
    lines = spark.read.text(folder)
    stamp = F.concat(F.substring("value", 1, 19), F.lit("Z"))
    return lines.select(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ssXXX")).alias("window_end"),
                        F.substring("value", 23, 1 << 30).alias("line"))
