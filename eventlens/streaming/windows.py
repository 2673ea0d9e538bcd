"""Window counts of sensor readings, live, with late readings accepted for a while and later ones set aside.

Spark's own watermark moves once per micro-batch and drops late rows without a trace. Here each row meets the watermark
that its predecessors have left, as in `eventlens.operators.lateness`. A batch adds its counts per sensor and window to
one table, the readings that came too late to another, and the largest time it has seen to a third, where the next batch
picks it up. Each batch owns a folder in the three tables and replaces it when it runs again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.expressions import add_micros, floor_time
from eventlens.operators.lateness import watermark_per_row
from eventlens.streaming.common import reached_before, read_landing, record_reached, replace_batch, start_writer

_COUNTS = "sensor_id string, window_start timestamp, readings long, too_late long"
_LATE = "seq long, sensor_id string, temperature double, ts timestamp, arrival_ts timestamp"


def count_batch(readings: DataFrame, target: str, batch_id: int, size_ms: int = 5000, delay_ms: int = 5000, lateness_ms: int = 5000) -> None:
    """Add the readings of one batch to the tables `counts`, `too_late` and `reached` below `target`."""
    before = reached_before(readings.sparkSession, target, batch_id)
    own = watermark_per_row(readings, delay_ms)
    met = F.greatest("watermark", F.timestamp_micros(F.lit(before).cast("long") - (delay_ms + 1) * 1000))
    start = floor_time("ts", size_ms * 1000)
    closed = add_micros(start, (size_ms + lateness_ms - 1) * 1000)
    judged = own.withColumns({"window_start": start, "late": F.coalesce(met >= closed, F.lit(False))}).drop("watermark").persist()
    try:
        replace_batch(judged.where("late").drop("late", "window_start"), os.path.join(target, "too_late"), batch_id)
        counts = judged.groupBy("sensor_id", "window_start").agg(F.count_if(~F.col("late")).alias("readings"), F.count_if("late").alias("too_late"))
        replace_batch(counts, os.path.join(target, "counts"), batch_id)
        record_reached(judged, target, batch_id)
    finally:
        judged.unpersist()


def start(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Count the readings that land in `source`, in the order of `seq`, into the tables below `target`."""
    readings = read_landing(spark, "sensor_readings", source, max_files_per_trigger)
    writer = readings.writeStream.foreachBatch(lambda batch, batch_id: count_batch(batch, target, batch_id))
    return start_writer(writer, checkpoint, available_now)


def read_counts(spark: SparkSession, target: str, size_ms: int = 5000) -> DataFrame:
    """(sensor_id, window_start, window_end, readings, too_late), summed over all batches."""
    parts = spark.read.schema(_COUNTS).parquet(os.path.join(target, "counts"))
    return parts.groupBy("sensor_id", "window_start").agg(F.sum("readings").alias("readings"), F.sum("too_late").alias("too_late")).select(
        "sensor_id", "window_start", add_micros("window_start", size_ms * 1000).alias("window_end"), "readings", "too_late")


def read_too_late(spark: SparkSession, target: str) -> DataFrame:
    """The readings that came too late for their window."""
    return spark.read.schema(_LATE).parquet(os.path.join(target, "too_late")).drop("batch_id")
