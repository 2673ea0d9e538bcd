"""Messages that contain the current keyword, live, while messages and keyword changes both stream in.

A keyword holds from its time on until the next one. A change that arrives late also decides messages that were judged
before: each batch judges its own messages and the stored ones since its earliest change. The latest judgement counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.expressions import floor_time
from eventlens.operators.text import with_keyword
from eventlens.streaming.common import read_landing, replace_batch, start_writer

HOUR_MICROS = 3_600_000_000

_MESSAGES = "seq long, ts timestamp, text string, batch_id long, hour_start timestamp"
_UPDATES = "seq long, ts timestamp, keyword string, batch_id long"
_JUDGED = "seq long, text string, keyword string, batch_id long"


def judge_batch(rows: DataFrame, target: str, batch_id: int) -> None:
    """Judge a batch of (seq, ts, text, keyword, is_update) into the tables below `target`."""
    spark = rows.sparkSession
    messages = rows.where("not is_update").select("seq", "ts", "text", floor_time("ts", HOUR_MICROS).alias("hour_start"))
    replace_batch(messages, os.path.join(target, "messages"), batch_id, "hour_start")
    replace_batch(rows.where("is_update and keyword is not null").select("seq", "ts", "keyword"), os.path.join(target, "updates"), batch_id)
    stored, updates = (spark.read.schema(schema).parquet(os.path.join(target, table)).where(F.col("batch_id") <= batch_id)
                       for table, schema in (("messages", _MESSAGES), ("updates", _UPDATES)))
    changed = updates.where(F.col("batch_id") == batch_id).agg(F.unix_micros(F.min("ts"))).first()[0]
    due = F.col("batch_id") == batch_id
    if changed is not None:  # the hour is a folder, so older messages aren't read
        since = F.timestamp_micros(F.lit(changed))
        due = due | ((F.col("ts") >= since) & (F.col("hour_start") >= F.timestamp_micros(F.lit(changed - changed % HOUR_MICROS))))
    found = with_keyword(stored.where(due), updates)
    hit = F.coalesce(F.col("text").contains(F.col("keyword")), F.lit(False))
    # A message without the keyword is noted too, without its text, as it may have been reported before.
    replace_batch(found.select("seq", *[F.when(hit, F.col(c)).alias(c) for c in ("text", "keyword")]), os.path.join(target, "judged"), batch_id)


def start(spark: SparkSession, messages: str, updates: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Judge the messages landing in one folder by the keyword changes landing in another."""
    texts = read_landing(spark, "message_log", messages, max_files_per_trigger).select(
        "seq", "ts", "text", F.lit(None).cast("string").alias("keyword"), F.lit(False).alias("is_update"))
    changes = read_landing(spark, "keyword_updates", updates, max_files_per_trigger).select(
        "seq", "ts", F.lit(None).cast("string").alias("text"), "keyword", F.lit(True).alias("is_update"))
    writer = texts.union(changes).writeStream.foreachBatch(lambda batch, batch_id: judge_batch(batch, target, batch_id))
    return start_writer(writer, checkpoint, available_now)


def read_matches(spark: SparkSession, target: str) -> DataFrame:
    """(seq, text, keyword) of the messages that contain the keyword of their time, as far as it is known."""
    judged = spark.read.schema(_JUDGED).parquet(os.path.join(target, "judged"))
    last = judged.groupBy("seq").agg(F.max_by(F.struct("text", "keyword"), "batch_id").alias("x")).select("seq", "x.*")
    return last.where("keyword is not null")
