"""Resumable parse-and-land of landed sensor text lines.

Valid lines land as typed readings in a Parquet folder table; invalid lines land in a quarantine folder. Both go
through Spark's file sink, whose checkpoint and commit log make every landed row appear exactly once however often
the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.transforms import invalid_lines, parse_sensor_lines, valid_lines
from eventlens.tables import SCHEMAS


def landed(parsed: DataFrame) -> DataFrame:
    return valid_lines(parsed).select("seq", "sensor_id", "ts", "temperature", "file_name")


def rejected(parsed: DataFrame) -> DataFrame:
    return invalid_lines(parsed).select("seq", "file_name", "line_no", "line", "reason")


def start(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
          max_files_per_trigger: int = 1, available_now: bool = True) -> list:
    """Start the two landing queries; returns them so callers can wait for or stop them."""
    lines = (spark.readStream.schema(SCHEMAS["sensor_lines"]).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(source))
    parsed = parse_sensor_lines(lines)
    queries = []
    for name, df, path in (("landed", landed(parsed), target), ("quarantine", rejected(parsed), quarantine)):
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation",
                                                                           f"{checkpoint}/{name}")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("seq long, sensor_id string, ts timestamp, temperature double, file_name string").parquet(target)
