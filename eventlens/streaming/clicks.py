"""Loading the click stream from comma-separated text files as they land, into a typed table and a quarantine.

One query parses each line once and writes both tables as parts of one Parquet table, split by `reason`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.files import line_stream
from eventlens.streaming.common import append_to

CLICKS = "user_id long, item_id long, category_id long, behavior string, ts timestamp"
_LOADED = f"{CLICKS}, line string, file_name string, reason string"
VALID = "none"


def parse_click_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Add the fields of `user_id,item_id,category_id,behavior,epoch_seconds` and `reason`, the first failed check.

    The ids are whole numbers or empty, the seconds have 1 to 10 digits; `behavior` is taken as it is. An empty field is
    null. A valid line has the reason `none` and no copy of itself in `line`.
    """
    parts = F.split(line, ",", -1)
    field = lambda k: F.get(parts, F.lit(k))
    number = lambda k: field(k).try_cast("long")
    bad_id = lambda k: ~field(k).rlike(r"^([+-]?[0-9]+)?\z") | ((field(k) != "") & number(k).isNull())
    reason = (F.when(F.size(parts) != 5, "field_count").when(bad_id(0), "bad_user").when(bad_id(1), "bad_item")
              .when(bad_id(2), "bad_category").when(~field(4).rlike(r"^[0-9]{1,10}\z"), "bad_seconds").otherwise(VALID))
    typed = {"user_id": number(0), "item_id": number(1), "category_id": number(2), "behavior": F.nullif(field(3), F.lit("")),
             "ts": F.timestamp_seconds(field(4).try_cast("long"))}
    parsed = lines.withColumn("reason", reason)
    valid = F.col("reason") == VALID
    return parsed.withColumns({**{name: F.when(valid, value) for name, value in typed.items()}, "line": F.when(~valid, F.col(line))})


def start(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int = 1,
          available_now: bool = True) -> StreamingQuery:
    """Load the text files that land in `source` into the table `target`."""
    lines = line_stream(spark, source, max_files_per_trigger).select("value", F.col("_metadata.file_name").alias("file_name"))
    rows = parse_click_lines(lines).select("user_id", "item_id", "category_id", "behavior", "ts", "line", "file_name", "reason")
    return append_to(rows, target, checkpoint, available_now, "reason")


def read_clicks(spark: SparkSession, target: str) -> DataFrame:
    """The typed rows; only their part of the table is read."""
    return spark.read.schema(_LOADED).parquet(target).where(F.col("reason") == VALID).drop("reason", "line", "file_name")


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """(line, reason, file_name) of the lines that are not valid."""
    return spark.read.schema(_LOADED).parquet(target).where(F.col("reason") != VALID).select("line", "reason", "file_name")
