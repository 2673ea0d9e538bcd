"""Login and order jobs against their SQL statements, and the edge cases that tell the detectors apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators import sequences
from eventlens.plans import sequences as plans
from sqlcheck import assert_same

CASES = [
    (plans.login_three_adjacent_failures, plans.LOGIN_THREE_ADJACENT_FAILURES_SQL),
    (plans.login_three_failures_any_gap, plans.LOGIN_THREE_FAILURES_ANY_GAP_SQL),
    (plans.login_breakins, plans.LOGIN_BREAKINS_SQL),
    (plans.login_lockouts, plans.LOGIN_LOCKOUTS_SQL),
    (plans.order_pay_within, plans.ORDER_PAY_WITHIN_SQL),
    (plans.order_outcome_daily, plans.ORDER_OUTCOME_DAILY_SQL),
    (plans.order_payment_deadline, plans.ORDER_PAYMENT_DEADLINE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_with_hot_keys_split(spark, small_dir, tiny_chunks, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)


def _logins(spark, kinds):
    rows = [(i, 1, k, i * 1000) for i, k in enumerate(kinds)]
    df = spark.createDataFrame(rows, "seq long, user_id long, event_type string, ms long")
    return df.withColumn("ts", F.timestamp_millis("ms")).drop("ms")


@pytest.mark.parametrize("kinds,expected", [
    (["fail"] * 4, (2, 2, 1)),
    (["fail", "fail", "success", "fail"], (0, 1, 0)),
])
def test_login_detectors_differ(spark, kinds, expected):
    df = _logins(spark, kinds)
    fail = F.col("event_type") == "fail"
    got = (sequences.strict_sequence(df, "user_id", fail).count(),
           sequences.repeated_event(df, "user_id", fail).count(),
           sequences.failure_lockouts(df, "user_id", fail).where("outcome = 'lockout'").count())
    assert got == expected


def _orders(spark, events):
    rows = [(i, 1, t, ms) for i, (t, ms) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, order_id long, event_type string, ms long")
    return df.withColumn("ts", F.timestamp_millis("ms")).drop("ms")


@pytest.mark.parametrize("events,within,deadline", [
    ([("create", 0), ("pay", 5000)], ["timeout"], ["success"]),
    ([("create", 0), ("modify", 1000), ("pay", 2000)], [], ["success"]),
    ([("create", 0), ("pay", 9000)], ["timeout"], ["timeout", "success"]),
])
def test_order_detectors_differ(spark, events, within, deadline):
    df = _orders(spark, events)
    a = [r["status"] for r in sequences.next_within(df).collect()]
    b = [r["status"] for r in sequences.payment_deadline(df).orderBy("report_ts").collect()]
    assert (a, b) == (within, deadline)
