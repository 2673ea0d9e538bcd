"""Structured Streaming jobs: landed in several files, run to completion, restarted, and compared with batch forms."""

from __future__ import annotations

import os

from landing import land
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans import changes, sensors, traffic
from eventlens.streaming import cdc_upsert, hot_items, ingest
from eventlens.tables import read_table
from sqlcheck import assert_same, rows_of, same_bags


def same(a: DataFrame, b: DataFrame) -> bool:
    cols = sorted(a.columns)
    return sorted(b.columns) == cols and same_bags(rows_of(a.toPandas(), cols), rows_of(b.toPandas(), cols))


def run(query) -> None:
    queries = query if isinstance(query, list) else [query]
    for q in queries:
        q.awaitTermination(300)
        assert q.exception() is None


def test_cdc_upsert_stream_survives_restart_and_redelivery(spark, small_dir, scratch_dir):
    source, target, ck = (os.path.join(scratch_dir, n) for n in ("src", "target", "ck"))
    env = read_table(spark, small_dir, "change_envelopes")
    land(env, source, "log_offset", 4)
    run(cdc_upsert.start(spark, source, target, ck, max_files_per_trigger=1))
    expected = changes.cdc_materialize(spark, small_dir)
    assert same(cdc_upsert.read_target(spark, target), expected)
    # Restart with the same checkpoint after a redelivery of the earliest envelopes: nothing changes.
    lo = env.agg(F.min("log_offset")).first()[0]
    land(env.where(F.col("log_offset") < lo + 200), source, "log_offset", 1, first=10)
    run(cdc_upsert.start(spark, source, target, ck, max_files_per_trigger=1))
    assert same(cdc_upsert.read_target(spark, target), expected)
    # A batch that already committed is skipped when replayed.
    cdc_upsert.apply_batch(spark, env.limit(0), target, 0)
    assert same(cdc_upsert.read_target(spark, target), expected)
    # A batch of one made-up create rewrites one bucket only; the other buckets keep their earlier versions.
    hi = env.agg(F.max("log_offset")).first()[0]
    new = ('{"before": null, "after": {"id": 990000001, "name": "new"}, "source": {"lsn": 1}, "op": "c", '
           '"ts_ms": 1}')
    one = spark.createDataFrame([(hi + 1, 0, "990000001", new, None)], env.schema)
    cdc_upsert.apply_batch(spark, one, target, 100)
    written = [d for d in os.listdir(os.path.join(target, "v=100")) if d.startswith("bucket=")]
    assert len(written) == 1
    added = spark.createDataFrame([(990000001, "new")], "id long, name string")
    assert same(cdc_upsert.read_target(spark, target), expected.unionByName(added))


def test_resumable_ingest_lands_each_line_once(spark, small_dir, scratch_dir):
    source, target, bad, ck = (os.path.join(scratch_dir, n) for n in ("src", "landed", "bad", "ck"))
    lines = read_table(spark, small_dir, "sensor_lines")
    cut = lines.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    land(lines.where(F.col("seq") <= cut), source, "seq", 3)
    run(ingest.start(spark, source, target, bad, ck))
    # Stopped here; more files land, and the job resumes from its checkpoint.
    land(lines.where(F.col("seq") > cut), source, "seq", 2, first=3)
    run(ingest.start(spark, source, target, bad, ck))
    got = ingest.read_landed(spark, target)
    assert got.count() == got.select("seq").distinct().count()
    assert same(got, sensors.resumable_sensor_ingest(spark, small_dir))
    assert same(spark.read.parquet(bad), sensors.sensor_line_quarantine(spark, small_dir))


def test_hot_items_stream_ranks_each_hour_once(spark, small_dir, scratch_dir):
    source, target, ck = (os.path.join(scratch_dir, n) for n in ("src", "target", "ck"))
    behavior = read_table(spark, small_dir, "user_behavior")
    cut = behavior.agg(F.percentile_approx("seq", 0.5)).first()[0]
    land(behavior.where(F.col("seq") <= cut), source, "seq", 2)
    run(hot_items.start(spark, source, target, ck, max_files_per_trigger=1))
    land(behavior.where(F.col("seq") > cut), source, "seq", 1, first=2)
    run(hot_items.start(spark, source, target, ck, max_files_per_trigger=1))
    assert_same(hot_items.read_rankings(spark, target, ended=True), small_dir, traffic.HOT_ITEMS_STREAM_SQL)
    final = hot_items.read_rankings(spark, target)
    assert final.where(F.col("window_end") > F.lit(behavior.agg(F.max("ts")).first()[0])).count() == 0


def test_hot_items_stream_counts_late_views_of_open_hours(spark, scratch_dir):
    source, sink, ck = (os.path.join(scratch_dir, n) for n in ("src", "sink", "ck"))
    # Made-up views: item 2 gets three late views while its hour is open, one of them twice; item 3 comes
    # after the ranking of its hour.
    batches = [[(1, 1, "10:10"), (2, 1, "10:50")], [(3, 2, "10:20"), (4, 2, "10:30"), (5, 2, "10:05"), (5, 2, "10:05")],
               [(6, 9, "11:30")], [(7, 9, "12:30")], [(8, 3, "10:40"), (9, 9, "13:30")]]
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame([(s, 7, item, 1, "pv", f"2026-03-02 {t}:00") for s, item, t in batch],
                                     "seq long, user_id long, item_id long, category_id long, behavior string, ts string")
        land(rows.withColumn("ts", F.col("ts").cast("timestamp")), source, "seq", 1, first=i)
    run(hot_items.start(spark, source, sink, ck, max_files_per_trigger=1))
    got = hot_items.read_rankings(spark, sink).where("hour(window_start) = 10").select("item_id", "views").collect()
    assert sorted(map(tuple, got)) == [(1, 2), (2, 3)]
