"""Streaming hourly top items: an hour's ranking is final once any row has a time past the hour.

Views that come later are dropped. Each batch stores the views that are still in time, by hour, and then ranks the hours
that it has closed from all stored views, so each hour is ranked once. A batch that runs again replaces its parts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.traffic import top_items, views_before_ranking
from eventlens.streaming.common import reached_before, read_landing, record_reached, replace_batch, start_writer

_VIEWS = "seq long, item_id long, window_end timestamp, batch_id long, window_start timestamp"
_RANKS = "window_start timestamp, window_end timestamp, rank int, item_id long, views long"


def _ranked(spark: SparkSession, target: str, n: int, batch_id: int, after: int | None, until: int | None) -> DataFrame:
    """The ranking of the hours that end after `after` and at or before `until`, from the views up to a batch."""
    views = spark.read.schema(_VIEWS).parquet(os.path.join(target, "views")).where(F.col("batch_id") <= batch_id)
    # The start is a partition column, so only the folders of these hours are read.
    end = F.unix_micros(F.col("window_start")) + 3_600_000_000
    hours = views.where((end > after if after is not None else F.lit(True)) & (end <= until if until is not None else F.lit(True)))
    once = hours.dropDuplicates(["seq"])
    return top_items(once.groupBy("item_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("views")), n)


def rank_batch(behavior: DataFrame, target: str, batch_id: int, n: int = 3) -> None:
    """Store the views of one batch and rank the hours that it closes, in tables below `target`."""
    spark = behavior.sparkSession
    before = reached_before(spark, target, batch_id)
    replace_batch(views_before_ranking(behavior, before), os.path.join(target, "views"), batch_id, "window_start")
    now = behavior.agg(F.unix_micros(F.max("ts"))).first()[0]
    if now is not None and (before is None or now > before):
        replace_batch(_ranked(spark, target, n, batch_id, before, now), os.path.join(target, "rankings"), batch_id)
    record_reached(behavior, target, batch_id)


def start(spark: SparkSession, source: str, target: str, checkpoint: str, n: int = 3, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Rank the behaviour rows that land in `source`, in the order of `seq`."""
    behavior = read_landing(spark, "user_behavior", source, max_files_per_trigger)
    writer = behavior.writeStream.foreachBatch(lambda batch, batch_id: rank_batch(batch, target, batch_id, n))
    return start_writer(writer, checkpoint, available_now, pause="1 minute")


def read_rankings(spark: SparkSession, target: str, ended: bool = False, n: int = 3) -> DataFrame:
    """The final rankings; after the last row (`ended`) also those of the hours that no later row has closed."""
    final = spark.read.schema(_RANKS).parquet(os.path.join(target, "rankings")).drop("batch_id")
    if not ended:
        return final
    last = 1 << 62
    return final.union(_ranked(spark, target, n, last, reached_before(spark, target, last), None))
