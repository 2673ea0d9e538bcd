"""Sensor jobs against their SQL statements; timer jobs against short sequential models."""

from __future__ import annotations

import pytest

from eventlens.plans import sensors as plans
from sqlcheck import assert_same, duckdb_result, rows_of

CASES = [
    (plans.temperature_jump_alerts, plans.TEMPERATURE_JUMP_ALERTS_SQL),
    (plans.event_time_followups, plans.EVENT_TIME_FOLLOWUPS_SQL),
    (plans.arrival_followups, plans.ARRIVAL_FOLLOWUPS_SQL),
    (plans.fire_alerts, plans.FIRE_ALERTS_SQL),
    (plans.sensor_alert_feed, plans.SENSOR_ALERT_FEED_SQL),
    (plans.sensor_silence_report, plans.SENSOR_SILENCE_REPORT_SQL),
    (plans.watermark_audit, plans.WATERMARK_AUDIT_SQL),
    (plans.late_row_routing, plans.LATE_ROW_ROUTING_SQL),
    (plans.merged_watermark_audit, plans.MERGED_WATERMARK_AUDIT_SQL),
    (plans.on_time_window_count, plans.ON_TIME_WINDOW_COUNT_SQL),
    (plans.allowed_lateness_updates, plans.ALLOWED_LATENESS_UPDATES_SQL),
    (plans.sensor_rolling_sum, plans.SENSOR_ROLLING_SUM_SQL),
    (plans.sensor_rolling_max, plans.SENSOR_ROLLING_MAX_SQL),
    (plans.sensor_rolling_max_by, plans.SENSOR_ROLLING_MAX_BY_SQL),
    (plans.sensor_rolling_range, plans.SENSOR_ROLLING_RANGE_SQL),
    (plans.sensor_rolling_avg, plans.SENSOR_ROLLING_AVG_SQL),
    (plans.sensor_running_count, plans.SENSOR_RUNNING_COUNT_SQL),
    (plans.global_running_index, plans.GLOBAL_RUNNING_INDEX_SQL),
    (plans.source_partition_running_count, plans.SOURCE_PARTITION_RUNNING_COUNT_SQL),
    (plans.sensor_count_window_avg, plans.SENSOR_COUNT_WINDOW_AVG_SQL),
    (plans.temperature_routing, plans.TEMPERATURE_ROUTING_SQL),
    (plans.sensor_redistribute, plans.SENSOR_REDISTRIBUTE_SQL),
    (plans.sensor_reading_union, plans.SENSOR_READING_UNION_SQL),
    (plans.sensor_smoke_connect, plans.SENSOR_SMOKE_CONNECT_SQL),
    (plans.sensor_line_ingest, plans.SENSOR_LINE_INGEST_SQL),
    (plans.sensor_line_quarantine, plans.SENSOR_LINE_QUARANTINE_SQL),
    (plans.resumable_sensor_ingest, plans.RESUMABLE_SENSOR_INGEST_SQL),
    (plans.sensor_kafka_relay, plans.SENSOR_KAFKA_RELAY_SQL),
    (plans.sensor_latest_kv, plans.SENSOR_LATEST_KV_SQL),
    (plans.sensor_search_index, plans.SENSOR_SEARCH_INDEX_SQL),
    (plans.sensor_jdbc_upsert, plans.SENSOR_JDBC_UPSERT_SQL),
    (plans.sensor_tumbling_count, plans.SENSOR_TUMBLING_COUNT_SQL),
    (plans.sensor_sliding_count, plans.SENSOR_SLIDING_COUNT_SQL),
    (plans.sensor_session_count, plans.SENSOR_SESSION_COUNT_SQL),
    (plans.sensor_tumbling_sum, plans.SENSOR_TUMBLING_SUM_SQL),
    (plans.sensor_hourly_summary, plans.SENSOR_HOURLY_SUMMARY_SQL),
    (plans.sensor_arrival_tumbling_avg, plans.SENSOR_ARRIVAL_TUMBLING_AVG_SQL),
    (plans.sensor_arrival_tumbling_range, plans.SENSOR_ARRIVAL_TUMBLING_RANGE_SQL),
    (plans.sensor_arrival_global_sum, plans.SENSOR_ARRIVAL_GLOBAL_SUM_SQL),
    (plans.sensor_arrival_sliding_avg, plans.SENSOR_ARRIVAL_SLIDING_AVG_SQL),
    (plans.sensor_arrival_sliding_distinct, plans.SENSOR_ARRIVAL_SLIDING_DISTINCT_SQL),
    (plans.sensor_arrival_session_sum, plans.SENSOR_ARRIVAL_SESSION_SUM_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_with_hot_keys_split(spark, small_dir, tiny_chunks, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


BOUNDED = [c for c in CASES if c[0] in (plans.global_running_index, plans.sensor_rolling_max_by,
                                        plans.temperature_jump_alerts, plans.merged_watermark_audit)]


@pytest.mark.parametrize("job,sql", BOUNDED, ids=[c[0].__name__ for c in BOUNDED])
def test_one_chunk_gives_the_same(spark, small_dir, tiny_chunks, job, sql):
    spark.conf.set("eventlens.order.chunks", "1")
    assert_same(job(spark, small_dir), small_dir, sql)


def test_periodic_totals_choose_their_rows_once(spark, monkeypatch):
    from eventlens.operators import alerts, ordering

    read, init = [], ordering.KeyedOrder.__init__

    def watched(self, df, keys, order, chunks=None, spread=None):
        read.append((df if spread is None else spread).columns)
        init(self, df, keys, order, chunks, spread)

    monkeypatch.setattr(ordering.KeyedOrder, "__init__", watched)
    rows = spark.range(40).selectExpr("id as seq", "'a' as sensor_id", "timestamp_seconds(id * 3) as arrival_ts")
    got = alerts.periodic_total(rows).orderBy("total").collect()
    assert [r["total"] for r in got] == [4, 8, 12, 16, 20, 24, 28, 32, 36, 40]
    assert read == [["sensor_id", "seq", "at"]] * len(read)  # cut points come from the readings, not from chosen rows
