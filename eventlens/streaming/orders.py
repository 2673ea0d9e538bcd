"""Outcomes of orders, live: paid within five seconds or timed out, corrected when late events arrive.

The state store keeps the events of all orders, many orders in a row. A creation without a next event waits for an event-time timer, so a
timeout is reported without a further event. Every change of an outcome is appended to a log with a rising version;
the latest version of each creation is the current table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from eventlens.functions.expressions import normalized
from eventlens.streaming.common import append_to, by_key_group, plain_values, read_landing, with_clock

LIMIT_MICROS = 5_000_000

CHANGES = "create_seq long, order_id long, created long, status string, paid long, version long"
_STATE = "order_id array<long>, seq array<long>, at array<long>, kind array<string>, told array<string>, version long"


def _judge(events: list[list], now: int) -> Iterator[tuple[list, str, int | None]]:
    """(creation, status, time of payment) of every creation in `events`, which are [order, seq, at, kind, told] in order.

    An `open` creation has no next event and its time is not over yet; `none` means there is no outcome.
    """
    for event, following in zip(events, [*events[1:], None]):
        if event[3] == "create":
            end = math.inf if event[2] is None else event[2] + LIMIT_MICROS
            if following is None or following[0] != event[0]:
                yield event, "timeout" if end <= now else "open", None
            elif following[2] is not None and following[2] >= end:
                yield event, "timeout", None
            else:
                yield (event, "paid", following[2]) if following[3] == "pay" else (event, "none", None)


def _follow(_group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    *columns, version = state.get if state.exists else ([], [], [], [], [], 0)
    events = [list(e) for e in zip(*columns)]
    if not state.hasTimedOut:
        for part in parts:
            numbers = [plain_values(part[c], whole=True) for c in ("order_id", "seq", "at")]
            events += [[*e, ""] for e in zip(*numbers, plain_values(part["kind"]))]
        events.sort(key=lambda e: [-math.inf if v is None else v for v in (e[0], e[2], e[1])])
    now, changed, waiting = state.getCurrentWatermarkMs() * 1000, [], []
    for event, status, paid in _judge(events, now):
        if event[4] != f"{status}{paid}":
            event[4] = f"{status}{paid}"
            version += 1
            changed.append((event[1], event[0], event[2], status, paid, version))
        if status == "open" and event[2] is not None:
            waiting.append(event[2] + LIMIT_MICROS)
    state.update((*[list(c) for c in zip(*events)], version))
    if waiting:
        state.setTimeoutTimestamp(-(-min(waiting) // 1000))
    if changed:
        yield pd.DataFrame(changed, columns=["create_seq", "order_id", "created", "status", "paid", "version"]).astype({"order_id": "Int64", "created": "Int64", "paid": "Int64"})


def outcome_changes(events: DataFrame) -> DataFrame:
    """Every change of a creation's outcome, from a stream of order events in any order."""
    rows = with_clock(events, "ts").select("clock", "seq", "order_id", F.unix_micros("ts").alias("at"), normalized("event_type").alias("kind"))
    return by_key_group(rows, "order_id").applyInPandasWithState(_follow, CHANGES, _STATE, "append", "EventTimeTimeout")


def start(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Log the outcome changes of the order events that land in `source` to the table `target`."""
    events = read_landing(spark, "order_events", source, max_files_per_trigger)
    return append_to(outcome_changes(events), target, checkpoint, available_now)


def read_outcomes(spark: SparkSession, target: str, ended: bool = False) -> DataFrame:
    """The current outcomes: (create_seq, order_id, create_ts, status, pay_ts), one row for each creation that has one.

    After the last event (`ended`) nothing can follow, so creations that are still open have timed out.
    """
    log = spark.read.schema(CHANGES).parquet(target)
    last = log.groupBy("create_seq").agg(F.max_by(F.struct("order_id", "created", "status", "paid"), "version").alias("x")).select("create_seq", "x.*")
    status = F.when((F.col("status") == "open") & F.lit(ended), "timeout").otherwise(F.col("status"))
    return last.select("create_seq", "order_id", F.timestamp_micros("created").alias("create_ts"), status.alias("status"),
                       F.timestamp_micros("paid").alias("pay_ts")).where("status in ('paid', 'timeout')")
