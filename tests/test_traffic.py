"""Click-stream jobs against their SQL statements, plus the properties SQL cannot state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import traffic as plans
from sqlcheck import assert_same, duckdb_result

CASES = [
    (plans.hot_items_hourly, plans.HOT_ITEMS_HOURLY_SQL),
    (plans.page_views_hourly, plans.PAGE_VIEWS_HOURLY_SQL),
    (plans.unique_visitors_hourly, plans.UNIQUE_VISITORS_HOURLY_SQL),
    (plans.item_views_hourly, plans.ITEM_VIEWS_HOURLY_SQL),
    (plans.hourly_traffic_report, plans.HOURLY_TRAFFIC_REPORT_SQL),
    (plans.late_behavior_report, plans.LATE_BEHAVIOR_REPORT_SQL),
    (plans.behavior_clean_load, plans.BEHAVIOR_CLEAN_LOAD_SQL),
    (plans.category_views_hourly, plans.CATEGORY_VIEWS_HOURLY_SQL),
    (plans.hot_items_sliding, plans.HOT_ITEMS_SLIDING_SQL),
    (plans.buy_conversion_daily, plans.BUY_CONVERSION_DAILY_SQL),
    (plans.item_views_by_category_top, plans.ITEM_VIEWS_BY_CATEGORY_TOP_SQL),
    (plans.behavior_quarantine, plans.BEHAVIOR_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, job, sql):
    assert assert_same(job(spark, small_dir), small_dir, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_approx_visitors_within_five_percent(spark, mid_dir):
    approx = plans.unique_visitors_hourly_approx(spark, mid_dir).drop("window_end").toPandas().set_index(
        "window_start")
    exact = plans.unique_visitors_hourly(spark, mid_dir).toPandas().set_index("window_start")
    joined = exact.join(approx, how="outer")
    assert len(joined) == len(exact) == len(approx)
    for v, e in zip(joined["visitors"], joined["visitors_estimate"]):
        assert (e == 0) if v == 0 else abs(e - v) <= 0.05 * v


def test_daily_from_sketches(spark, mid_dir, scratch_dir):
    hourly = plans.hourly_visitor_sketches(spark, mid_dir)
    hourly.write.mode("overwrite").parquet(f"{scratch_dir}/sketches")
    from eventlens.operators.traffic import daily_visitors_from_sketches
    daily = daily_visitors_from_sketches(spark.read.parquet(f"{scratch_dir}/sketches")).toPandas()
    exact = duckdb_result(mid_dir, r"""
        SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
               count(DISTINCT user_id) AS n
        FROM user_behavior WHERE lower(regexp_replace(behavior, '^\s+|\s+$', '', 'g')) = 'pv' AND ts IS NOT NULL
        GROUP BY 1""")
    m = {str(d)[:10]: n for d, n in zip(exact["day"], exact["n"])}
    assert len(daily) == len(m)
    for d, e in zip(daily["day"], daily["visitors_estimate"]):
        assert abs(e - m[str(d)[:10]]) <= 0.05 * m[str(d)[:10]]


def test_hot_items_tie_break_and_short_hours(spark):
    # Made-up click rows: one hour with two equally viewed items, another with a single item.
    rows = [(1, 7, 20, 1, " PV", "2026-03-02 10:00:01"), (2, 7, 10, 1, "pv", "2026-03-02 10:10:00"),
            (2, 7, 10, 1, "pv", "2026-03-02 10:10:00"), (3, 8, 30, 1, "pv", "2026-03-02 11:00:00"),
            (4, 9, 40, 1, "buy", "2026-03-02 11:30:00")]
    df = spark.createDataFrame(rows, "seq long, user_id long, item_id long, category_id long, behavior string, ts string")
    df = df.withColumn("ts", F.to_timestamp("ts"))
    from eventlens.operators.traffic import hot_items
    got = [(r["rank"], r["item_id"], r["views"]) for r in hot_items(df).orderBy("window_start", "rank").collect()]
    assert got == [(1, 10, 1), (2, 20, 1), (1, 30, 1)]


def test_clean_load_partitions_every_seq(spark, small_dir):
    clean = plans.behavior_clean_load(spark, small_dir)
    bad = plans.behavior_quarantine(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/user_behavior.parquet").select("seq").distinct().count()
    assert clean.count() + bad.count() == total
    assert clean.select("seq").intersect(bad.select("seq")).count() == 0


@pytest.mark.parametrize("job,sql", [(plans.hot_items_sliding, plans.HOT_ITEMS_SLIDING_SQL), (plans.hourly_traffic_report, plans.HOURLY_TRAFFIC_REPORT_SQL)])
def test_tasks_grow_in_number_not_in_size(spark, small_dir, monkeypatch, job, sql):
    from eventlens.operators import traffic

    largest = []
    deal = traffic.dealt

    def watched(rows, number, *columns):
        out = deal(rows, number, *columns)
        largest.append(out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(traffic, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(traffic, "dealt", watched)
    assert_same(job(spark, small_dir), small_dir, sql)
    assert len(largest) == 2 and max(largest) < 1000


def test_windows_that_their_slide_does_not_divide(spark):
    from eventlens.operators.traffic import item_views

    rows = spark.createDataFrame([(i, 1, "pv", 37 * i) for i in range(40)], "seq long, item_id long, behavior string, at long")
    got = item_views(rows.withColumn("ts", F.timestamp_seconds("at")), "5 minutes", "2 minutes").collect()
    expected = {w: n for w in range(-240, 1560, 120) if (n := sum(w <= 37 * i < w + 300 for i in range(40)))}
    assert {int(r["window_start"].timestamp()): r["views"] for r in got} == expected
