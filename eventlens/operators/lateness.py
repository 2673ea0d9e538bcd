"""Watermarks over an arrival log and the late-data policies built on them.

A row's watermark is the largest event time among rows that arrived before it (smaller `seq`), minus the allowed
out-of-orderness and one millisecond; the first row has none. It is shared by all keys and never falls. Spark's
streaming watermark advances once per micro-batch; these batch forms replay the per-row rule exactly.

The global running maximum is computed with `ordering.max_before`, which chunks the arrival order so no single task
sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.expressions import add_micros
from eventlens.operators import ordering


def watermark_per_row(df: DataFrame, delay_ms: int, seq: str = "seq", ts: str = "ts",
                      out: str = "watermark") -> DataFrame:
    """Add `out`: (largest `ts` among rows with a smaller `seq`) - delay - 1 ms, null for the first row."""
    marked = ordering.max_before(df, [], [seq], F.col(ts), "_max_before")
    return marked.withColumn(out, add_micros("_max_before", -(delay_ms + 1) * 1000)).drop("_max_before")


def watermark_audit(readings: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Each reading with the watermark in force when it arrived and whether it is behind it."""
    cols = readings.select("seq", "sensor_id", "ts")
    m = watermark_per_row(cols, delay_ms)
    is_late = F.col("watermark").isNotNull() & (F.col("ts") < F.col("watermark"))
    return m.select("seq", "sensor_id", "ts", "watermark", is_late.alias("is_late"))


def route_late_rows(readings: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Route each row 'late' when strictly behind its watermark, else 'on_time'; nothing is dropped."""
    m = watermark_per_row(readings.select("seq", "sensor_id", "ts"), delay_ms)
    late = F.col("watermark").isNotNull() & (F.col("ts") < F.col("watermark"))
    return m.select("seq", "sensor_id", "ts", "watermark",
                    F.when(late, F.lit("late")).otherwise(F.lit("on_time")).alias("route"))


def _windowed(df: DataFrame, size: str) -> DataFrame:
    w = F.window("ts", size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def on_time_window_count(readings: DataFrame, key: str = "sensor_id", size: str = "5 seconds",
                         delay_ms: int = 5000) -> DataFrame:
    """Window counts per key that leave out rows arriving after their window had fired.

    A window [start, end) fires once the watermark reaches end - 1 ms; a row is kept while its watermark is below.
    """
    m = _windowed(watermark_per_row(readings.select("seq", key, "ts"), delay_ms), size)
    fired = add_micros("window_end", -1000)
    kept = m.where(F.col("watermark").isNull() | (F.col("watermark") < fired))
    return kept.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("readings"))


def allowed_lateness_updates(readings: DataFrame, key: str = "sensor_id", size: str = "5 seconds",
                             delay_ms: int = 5000, lateness_ms: int = 5000) -> DataFrame:
    """A 'first' count when a window fires, then an 'update' per late row accepted within the lateness.

    Rows later than the lateness are dropped. Windows without an on-time row never fire and report nothing.
    """
    m = _windowed(watermark_per_row(readings.select("seq", key, "ts"), delay_ms), size)
    fired = add_micros("window_end", -1000)
    closed = add_micros("window_end", lateness_ms * 1000 - 1000)
    wm = F.col("watermark")
    cls = (F.when(wm.isNull() | (wm < fired), F.lit("on_time"))
           .when(wm < closed, F.lit("late")))
    m = m.withColumn("cls", cls).where(F.col("cls").isNotNull())
    # On-time counts per window combine on the map side; late rows then look up their window's count and take a
    # running count in arrival order, chunked when one window holds very many late rows.
    on_time = (m.where(F.col("cls") == "on_time").groupBy(key, "window_start", "window_end")
               .agg(F.count(F.lit(1)).alias("on_time")))
    first = on_time.withColumnRenamed("on_time", "readings").withColumn("kind", F.lit("first"))
    late = m.where(F.col("cls") == "late").select("seq", key, "window_start", "window_end")
    same_window = (late[key].eqNullSafe(on_time[key]) & (late["window_start"] == on_time["window_start"]))
    late = late.join(on_time, same_window, "inner").select("seq", late[key], late["window_start"],
                                                          late["window_end"], "on_time")
    late = ordering.running(late, [key, "window_start"], ["seq"], [("_n", "count", F.lit(1))])
    updates = (late.withColumn("readings", F.col("on_time") + F.col("_n"))
               .select(key, "window_start", "window_end", "readings").withColumn("kind", F.lit("update")))
    cols = [key, "window_start", "window_end", "kind", F.col("readings").cast("long").alias("readings")]
    return first.select(*cols).unionByName(updates.select(*cols))


def merged_watermark(df: DataFrame, source: str, delay_ms: int = 0, seq: str = "seq", ts: str = "ts") -> DataFrame:
    """Watermark of a merged feed: the minimum over all sources of each source's own watermark.

    Each source's watermark is its largest `ts` before the row (by `seq`) minus delay and 1 ms. The merged value is
    null until every source of the table has sent a time. What a source has reached before a row is what its next row
    finds, or its final maximum if it sends no more; so the minimum runs from the last row back to the current one.
    """
    own = ordering.max_before(df.select(seq, source, ts), [source], [seq], F.col(ts), "_own", spread=df)
    back = own.withColumn("_back", -F.col(seq))
    later = ordering.running(back, [], ["_back"], [("_later", "min", F.col("_own"))],
                             spread=df.select((-F.col(seq)).alias("_back")))
    ends = df.groupBy(source).agg(F.max(ts).alias("last"), F.min(F.when(F.col(ts).isNotNull(), F.col(seq))).alias("first"))
    whole = ends.agg(F.min("last").alias("_end"), F.max("first").alias("_started"),
                     F.bool_and(F.col("first").isNotNull()).alias("_all_send"))
    reached = F.when(F.col("_all_send") & (F.col(seq) > F.col("_started")), F.least("_later", "_end"))
    return later.crossJoin(F.broadcast(whole)).select(  # one row
        seq, source, add_micros(reached, -(delay_ms + 1) * 1000).alias("merged_watermark"))
