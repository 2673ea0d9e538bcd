"""Continuous upsert of a change stream into a target table kept as versioned, bucketed Parquet snapshots.

Each micro-batch is merged by id into the current table: per id, the change with the larger `log_offset` wins,
whether it came in this batch or earlier. Deletes stay in the table as markers (`deleted = true`), so a replayed
older change cannot bring a row back.

Rows live in `buckets` buckets by a hash of the id. A batch rewrites only the buckets its changes touch, into a
folder named after its batch id, and then writes a commit table listing those buckets. The current version of a
bucket is the latest committed batch that wrote it. A batch that already committed is skipped, and an unfinished
one is overwritten when it is rerun, so a restart after a failure neither loses nor applies a batch twice.
Snapshots and commits are written by Spark, so the target may live on any file system Spark writes to; a commit
only becomes visible when its write job commits.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.cdc import change_key, parse_changes
from eventlens.streaming.common import read_landing

TARGET = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("deleted", T.BooleanType()),
])


_COMMIT = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
DEFAULT_BUCKETS = 64


def bucket_of(id_col: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def _commit_root(target: str) -> str:
    return os.path.join(target, "_commits")


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows `(batch_id, bucket)` of every commit table that was written completely; None before the first."""
    try:
        done = spark.read.schema(_COMMIT).json(_commit_root(target))
        done.limit(1).collect()
    except Exception as exc:  # no batch has committed yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return done


def _versions(spark: SparkSession, target: str, buckets: list[int] | None = None) -> tuple[set[int], dict[int, int]]:
    """Committed batch ids, and the latest committed batch of each bucket (one row per bucket)."""
    done = _commits(spark, target)
    if done is None:
        return set(), {}
    batches = {r["batch_id"] for r in done.select("batch_id").distinct().collect()}
    if buckets is not None:
        done = done.where(F.col("bucket").isin(buckets))
    latest = done.groupBy("bucket").agg(F.max("batch_id").alias("v")).collect()
    return batches, {r["bucket"]: r["v"] for r in latest}


def _read_buckets(spark: SparkSession, target: str, latest: dict[int, int]) -> DataFrame:
    if not latest:
        return spark.createDataFrame([], TARGET)
    paths = [os.path.join(target, f"v={v}", f"bucket={b}") for b, v in sorted(latest.items())]
    return spark.read.schema(TARGET).parquet(*paths)


def current_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """All rows of the current table, delete markers included."""
    return _read_buckets(spark, target, _versions(spark, target)[1])


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The table as its users see it: one row per id whose last change is not a delete."""
    return current_snapshot(spark, target).where(~F.col("deleted")).select("id", "name")


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge typed changes into a snapshot; the larger `log_offset` per id wins."""
    incoming = changes.select(change_key().alias("id"), F.col("after.name").alias("name"), "log_offset",
                              (F.col("op") == "d").alias("deleted"))
    both = current.select(*[f.name for f in TARGET.fields]).unionByName(incoming)
    best = both.groupBy("id").agg(F.max_by(F.struct("name", "log_offset", "deleted"), F.col("log_offset")).alias("b"))
    return best.select("id", "b.name", "b.log_offset", "b.deleted")


def apply_batch(spark: SparkSession, envelopes: DataFrame, target: str, batch_id: int,
                buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of raw envelopes into the target, rewriting only the buckets it touches.

    Idempotent per `batch_id`. The touched buckets are at most `buckets` values, so listing them is bounded.
    """
    # The batch is read twice (touched buckets, then the merge); keep it cached for the length of the batch.
    changes = parse_changes(envelopes).withColumn("_bucket", bucket_of(change_key(), buckets)).persist()
    try:
        touched = [r["_bucket"] for r in changes.select("_bucket").distinct().collect()]
        committed, latest = _versions(spark, target, touched)
        if batch_id in committed or not touched:
            return
        current = _read_buckets(spark, target, latest)
        merged = merge_changes(current, changes.drop("_bucket")).withColumn("bucket", bucket_of(F.col("id"), buckets))
        # The merge leaves rows spread by id over all tasks, so every bucket is written in parallel.
        merged.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(target, f"v={batch_id}"))
        marker = spark.createDataFrame([(batch_id, b) for b in sorted(touched)], _COMMIT).coalesce(1)
        marker.write.mode("overwrite").json(os.path.join(_commit_root(target), f"b={batch_id}"))
    finally:
        changes.unpersist()


def start(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True, buckets: int = DEFAULT_BUCKETS):
    """Stream landed envelope files from `source` into the target table; returns the running query."""
    stream = read_landing(spark, "change_envelopes", source, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, target, batch_id, buckets)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
