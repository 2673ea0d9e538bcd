"""An hourly overview of clicks, logins and order events, live, that says which hours are complete in all three streams.

Each batch stores its rows by hour and counts the hours that it touches anew, so late rows correct their hour and replayed
deliveries of a click count once. An hour is complete when the slowest stream has passed it; a silent stream holds back all
later hours.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.expressions import floor_time
from eventlens.streaming.common import read_landing, replace_batch, start_writer

# Result column and table of each stream.
STREAMS = {"clicks": "user_behavior", "logins": "login_events", "order_events": "order_events"}
HOUR_MICROS = 3_600_000_000

_ROWS = "stream string, seq long, batch_id long, hour_start timestamp"
_COUNTS = "hour_start timestamp, stream string, n long, batch_id long"
_REACHED = "stream string, largest timestamp"


def count_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Add a batch of (stream, seq, ts) to the tables below `target` and count the hours that it touches."""
    by_hour = rows.where("ts is not null").select("stream", "seq", floor_time("ts", HOUR_MICROS).alias("hour_start"))
    replace_batch(by_hour, os.path.join(target, "rows"), batch_id, "hour_start")
    stored = rows.sparkSession.read.schema(_ROWS).parquet(os.path.join(target, "rows")).where(F.col("batch_id") <= batch_id)
    touched = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select(F.unix_seconds("hour_start")).distinct().collect()]
    # Only the folders of these hours are read.
    hours = stored.where(F.col("hour_start").isin([F.timestamp_seconds(F.lit(t)) for t in touched]) if touched else F.lit(False))
    counts = hours.groupBy("hour_start", "stream").agg(F.count_distinct("seq").alias("n"))
    replace_batch(counts, os.path.join(target, "counts"), batch_id)
    replace_batch(rows.groupBy("stream").agg(F.max("ts").alias("largest")), os.path.join(target, "reached"), batch_id)


def start(spark: SparkSession, sources: dict[str, str], target: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Keep the overview below `target` current; `sources` has the landing folder of each stream in `STREAMS`."""
    parts = [read_landing(spark, table, sources[stream], max_files_per_trigger).select(F.lit(stream).alias("stream"), "seq", "ts")
             for stream, table in STREAMS.items()]
    writer = reduce(DataFrame.union, parts).writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, target, batch_id))
    return start_writer(writer, checkpoint, available_now)


def read_overview(spark: SparkSession, target: str) -> DataFrame:
    """(hour_start, clicks, logins, order_events, complete) of every hour with a row in any stream."""
    counts = spark.read.schema(_COUNTS).parquet(os.path.join(target, "counts"))
    last = counts.groupBy("hour_start", "stream").agg(F.max_by("n", "batch_id").alias("n"))
    hours = last.groupBy("hour_start").agg(*[F.coalesce(F.max(F.when(F.col("stream") == s, F.col("n"))), F.lit(0)).alias(s) for s in STREAMS])
    reached = spark.read.schema(_REACHED).parquet(os.path.join(target, "reached")).groupBy("stream").agg(F.max("largest").alias("largest"))
    # One row: how far the slowest stream is, if all have sent a time.
    slowest = reached.agg(F.when(F.count("largest") == len(STREAMS), F.unix_micros(F.min("largest"))).alias("_slowest"))
    passed = F.coalesce(F.unix_micros("hour_start") + HOUR_MICROS <= F.col("_slowest"), F.lit(False))
    return hours.crossJoin(F.broadcast(slowest)).select("hour_start", *STREAMS, passed.alias("complete"))
