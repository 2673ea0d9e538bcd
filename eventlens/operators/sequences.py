"""Sequence patterns per key: repeated login failures, lockouts, and order payment deadlines.

All of them are neighbour lookups (`lead`) and running counts in a per-key order, run through
`ordering.KeyedOrder` so that a user or order holding a large share of the rows is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.expressions import add_micros, normalized, utc_date
from eventlens.operators import ordering


def _matches(df: DataFrame, key: str, flag: Column, n: int, order: list[str]) -> DataFrame:
    rows = df.select("seq", key, "ts", flag.alias("_f"))

    def compute(d: DataFrame, w) -> DataFrame:
        for i in range(1, n):
            d = d.withColumn(f"_f{i}", F.lead("_f", i).over(w)).withColumn(f"_t{i}", F.lead("ts", i).over(w))
        return d

    r = ordering.with_neighbors(rows, [key], order, compute, n - 1)
    cond = F.col("_f")
    for i in range(1, n):
        cond = cond & F.coalesce(F.col(f"_f{i}"), F.lit(False))
    names = ["second_ts", "third_ts"] + [f"ts_{i + 1}" for i in range(3, n)]
    return r.where(cond).select(key, F.col("seq").alias("first_seq"), F.col("ts").alias("first_ts"),
                                *[F.col(f"_t{i}").alias(names[i - 1]) for i in range(1, n)])


def strict_sequence(events: DataFrame, key: str, is_step: Column, n: int = 3) -> DataFrame:
    """`n` directly successive rows of a key, in `(ts, seq)` order, that all satisfy `is_step`.

    Every qualifying row starts a match, so overlapping matches are all reported. No time limit applies.
    """
    rows = events.where(F.col(key).isNotNull())
    return _matches(rows, key, F.coalesce(is_step, F.lit(False)), n, ["ts", "seq"])


def repeated_event(events: DataFrame, key: str, is_step: Column, n: int = 3) -> DataFrame:
    """`n` successive rows satisfying `is_step` per key, skipping other rows in between."""
    rows = events.where(F.col(key).isNotNull() & F.coalesce(is_step, F.lit(False)))
    return _matches(rows, key, F.lit(True), n, ["ts", "seq"])


def failure_lockouts(events: DataFrame, key: str, is_failure: Column, n: int = 3) -> DataFrame:
    """Per key in arrival order: report every success, and every `n`-th failure in a row as a lockout.

    Either report resets the failure count, so lockouts never overlap. Any row that is not a failure counts as a
    success. Output: `seq, key, ts, outcome`.
    """
    rows = events.where(F.col(key).isNotNull()).select("seq", key, "ts", F.coalesce(is_failure, F.lit(False))
                                                       .alias("_fail"))
    ko = ordering.KeyedOrder(rows, [key], ["seq"])
    # Running number of the row, and of the last success up to it: failures since = the difference.
    r = ko.running([("_idx", "count", F.lit(1))], finish=False)
    r = ko.reuse(r).running([("_last_ok", "max", F.when(~F.col("_fail"), F.col("_idx")))])
    since = F.col("_idx") - F.coalesce(F.col("_last_ok"), F.lit(0))
    outcome = F.when(~F.col("_fail"), F.lit("success")).when(since % n == 0, F.lit("lockout"))
    return r.select("seq", key, "ts", outcome.alias("outcome")).where(F.col("outcome").isNotNull())


def success_after_failures(events: DataFrame, key: str, is_failure: Column, is_success: Column, source: str,
                           n: int = 3) -> DataFrame:
    """Each success directly after `n` or more failures in a row, with the length, start and sources of that run.

    Rows of a key follow each other by `(ts, seq)`. Every row that is not a failure ends a run, so a run and the row
    that ends it share the number of such rows before them. That number comes from a chunked running count and is part
    of the group, so a busy key is spread over its runs. Output: `seq, key, ts, source, failures, first_failure_ts,
    sources`.
    """
    fail = F.coalesce(is_failure, F.lit(False))
    rows = events.where(F.col(key).isNotNull()).select(
        "seq", key, "ts", source, fail.alias("_fail"), F.coalesce(is_success, F.lit(False)).alias("_success"))
    runs = ordering.running(rows, [key], ["ts", "seq"], [("_run", "count", F.when(~F.col("_fail"), 1))], exclusive=True)
    end = F.struct("seq", "ts", source, "_success")
    found = runs.groupBy(key, "_run").agg(
        F.max(F.when(~F.col("_fail"), end)).alias("_end"), F.count_if("_fail").alias("failures"),
        F.min(F.when(F.col("_fail"), F.col("ts"))).alias("first_failure_ts"),
        F.count_distinct(F.when(F.col("_fail"), F.col(source))).alias("sources"))
    return found.where(F.col("_end._success") & (F.col("failures") >= n)).select(
        "_end.seq", key, "_end.ts", f"_end.{source}", "failures", "first_failure_ts", "sources")


def next_within(events: DataFrame, key: str = "order_id", first: str = "create", second: str = "pay",
                within_ms: int = 5000) -> DataFrame:
    """Classify each `first` row by the key's next row in `(ts, seq)` order.

    'paid' when the next row is a `second` less than `within_ms` later; 'timeout' when there is no next row or it
    comes `within_ms` or more later; another kind of row inside the limit discards the creation silently.
    """
    rows = events.select("seq", key, "ts", normalized("event_type").alias("_type"))

    def compute(d: DataFrame, w) -> DataFrame:
        return d.withColumn("_next_type", F.lead("_type").over(w)).withColumn("_next_ts", F.lead("ts").over(w))

    r = ordering.with_neighbors(rows, [key], ["ts", "seq"], compute, 1)
    gap = F.unix_micros("_next_ts") - F.unix_micros("ts")
    limit = within_ms * 1000
    status = (F.when(F.col("_next_ts").isNull() | (gap >= limit), F.lit("timeout"))
              .when(F.col("_next_type") == second, F.lit("paid")))
    r = r.where(F.col("_type") == first).withColumn("status", status).where(F.col("status").isNotNull())
    return r.select(key, F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "status",
                    F.when(F.col("status") == "paid", F.col("_next_ts")).alias("pay_ts"))


def outcome_daily(classified: DataFrame) -> DataFrame:
    """Paid and timed-out creations per UTC day of creation, with the paid share."""
    per = classified.groupBy(utc_date("create_ts").alias("day")).agg(
        F.count(F.when(F.col("status") == "paid", 1)).alias("paid"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timed_out"))
    return per.withColumn("paid_share", F.col("paid") / (F.col("paid") + F.col("timed_out")))


def payment_deadline(events: DataFrame, key: str = "order_id", timeout_ms: int = 5000) -> DataFrame:
    """Per key: every 'pay' reports success; a 'create' after a payment reports success; an unpaid 'create'
    whose deadline passes before the next relevant row (or at the end) reports a timeout at its deadline.

    Only 'create' and 'pay' rows matter. Output: `seq, key, status, report_ts`.
    """
    rows = events.select("seq", key, "ts", normalized("event_type").alias("_type")).where(
        F.col("_type").isin("create", "pay"))
    ko = ordering.KeyedOrder(rows, [key], ["ts", "seq"])
    r = ko.running([("_pays_before", "count", F.when(F.col("_type") == "pay", 1))], finish=False, exclusive=True)

    def compute(d: DataFrame, w) -> DataFrame:
        return d.withColumn("_next_ts", F.lead("ts").over(w))

    r = ko.reuse(r).neighbors(compute, 1)
    deadline = add_micros("ts", timeout_ms * 1000)
    is_pay = F.col("_type") == "pay"
    paid = F.col("_pays_before") > 0
    status = (F.when(is_pay | paid, F.lit("success"))
              .when(F.col("_next_ts").isNull() | (F.col("_next_ts") > deadline), F.lit("timeout")))
    report = F.when(is_pay | paid, F.col("ts")).otherwise(deadline)
    out = r.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select("seq", key, "status", report.alias("report_ts"))
