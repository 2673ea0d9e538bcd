"""Click-stream metrics per event-time window: page views, visitors, item views and hourly top items.

The behaviour log is replayed now and then, so a `seq` can occur more than once; those rows are exact copies and
count once. Behaviour labels arrive with stray blanks and mixed case and are compared in normalized form.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.expressions import normalized, utc_date

HOUR = "1 hour"
VALID_BEHAVIORS = ("pv", "cart", "fav", "buy")
# Accuracy of the distinct-count sketches: 2^14 registers, about 0.8% relative standard error.
SKETCH_LG_K = 14
# Rows that a task groups at once, about 100 bytes of memory each.
ROWS_PER_TASK = 2_000_000


def dealt(rows: DataFrame, number: int, *columns: str) -> DataFrame:
    """Rows dealt out by `columns` to so many tasks that none holds much more than `ROWS_PER_TASK` of `number` rows.

    Grouping by these columns and others then needs no further shuffle, and its memory doesn't grow with the table.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(number / ROWS_PER_TASK))
    return rows.repartition(tasks, *columns)


def page_views(behavior: DataFrame, *columns: str) -> DataFrame:
    """Distinct page-view rows (normalized behavior 'pv') with a known event time, one per `seq`."""
    keep = ["seq", "ts", *columns]
    pv = behavior.where(normalized("behavior") == "pv").where(F.col("ts").isNotNull()).select(*keep)
    return dealt(pv, behavior.count(), "seq").dropDuplicates(["seq"])


def _hour(df: DataFrame, size: str = HOUR) -> DataFrame:
    return df.withColumn("_w", F.window("ts", size)).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")).drop("_w")


def page_views_per_window(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Number of page views per tumbling event-time window; late rows count in the window of their time."""
    pv = _hour(page_views(behavior), size)
    return pv.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("views"))


def unique_visitors(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Exact number of distinct non-null users with a page view per window (0 when all views are anonymous)."""
    pv = behavior.where(normalized("behavior") == "pv").where(F.col("ts").isNotNull()).select("ts", "user_id")
    # Anonymous views only show that the window had views, so they needn't meet in one task.
    pv = _hour(pv, size).withColumn("_deal", F.coalesce("user_id", F.unix_micros("ts"))).drop("ts")
    pv = dealt(pv, behavior.count(), "window_start", "_deal")
    # Replayed copies carry the same user, so no de-duplication by seq is needed for a distinct count.
    once = pv.dropDuplicates(["window_start", "_deal", "window_end", "user_id"])
    return once.groupBy("window_start", "window_end").agg(F.count_distinct("user_id").alias("visitors"))


def visitor_sketches(behavior: DataFrame, size: str = HOUR, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable HyperLogLog sketch of page-view users per window, of fixed size whatever the user count."""
    pv = behavior.where(normalized("behavior") == "pv").where(F.col("ts").isNotNull()).select("ts", "user_id")
    pv = _hour(pv, size)
    return pv.groupBy("window_start", "window_end").agg(
        F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def unique_visitors_approx(behavior: DataFrame, size: str = HOUR, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct page-view users per window from a fixed-size sketch."""
    sk = visitor_sketches(behavior, size, lg_k)
    return sk.select("window_start", "window_end",
                     F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate"))


def daily_visitors_from_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Merge stored hourly sketches into one estimate per UTC day, without touching raw rows."""
    per_day = hourly_sketches.groupBy(utc_date("window_start").alias("day")).agg(
        F.hll_union_agg("sketch", True).alias("sketch"))
    return per_day.select("day", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate"))


def _views_per_item(behavior: DataFrame, number: int, size: str) -> DataFrame:
    """Page views per item, null for views without one, and tumbling window.

    Replayed copies are equal in all columns, so they meet in the task of their item and window and are dropped there. A hot
    item is spread over its windows.
    """
    pv = behavior.where(normalized("behavior") == "pv").where(F.col("ts").isNotNull()).select("seq", "ts", "item_id")
    keys = ["item_id", "window_start", "window_end"]
    pv = dealt(_hour(pv, size).select("seq", *keys), number, "item_id", "window_start")
    return pv.dropDuplicates([*keys, "seq"]).groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))


def item_views(behavior: DataFrame, size: str = HOUR, slide: str | None = None) -> DataFrame:
    """Page views per item and tumbling (or sliding) window: `(item_id, window_start, window_end, views)`.

    Sliding windows add up the views of the short stretches that they consist of.
    """
    known, number = behavior.where(F.col("item_id").isNotNull()), behavior.count()
    if not slide:
        return _views_per_item(known, number, size)
    length, step = [pd.Timedelta(t).value // 1000 for t in (size, slide)]
    stretches = _views_per_item(known, number, f"{math.gcd(length, step)} microseconds")
    stretches = dealt(stretches, number * math.ceil(length / step), "item_id").withColumn("_at", F.unix_micros("window_start"))
    last = F.col("_at") - F.pmod("_at", F.lit(step))
    starts = F.array(*[last - k * step for k in range(math.ceil(length / step))])
    # Unlike `window`, `explode` keeps the rows dealt out by item, so the sums need no shuffle.
    windows = stretches.select("item_id", "views", "_at", F.explode(starts).alias("_start")).where(F.col("_at") < F.col("_start") + length)
    sums = windows.groupBy("item_id", "_start").agg(F.sum("views").alias("views"))
    return sums.select("item_id", F.timestamp_micros("_start").alias("window_start"),
                       F.timestamp_micros(F.col("_start") + length).alias("window_end"), "views")


def category_views(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Page views and distinct non-null visitors per item category and window.

    Replayed copies count once. Partial counts per task absorb a hot category; the distinct visitors are
    counted through a shuffle on (category, window, user), which a hot category spreads over its users.
    """
    pv = _hour(page_views(behavior, "user_id", "category_id").where(F.col("category_id").isNotNull()), size)
    return pv.groupBy("category_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("visitors"))


def top_items(counts: DataFrame, n: int = 3) -> DataFrame:
    """The `n` most viewed items per window, ties to the smaller item id, ranked 1..n without gaps."""
    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("item_id").asc())
    # Filtering directly on row_number lets Spark insert a partial WindowGroupLimit before the shuffle.
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "item_id", "views")


def hot_items(behavior: DataFrame, size: str = HOUR, n: int = 3, slide: str | None = None) -> DataFrame:
    """Top `n` items by page views per tumbling (or, with `slide`, sliding) event-time window."""
    return top_items(item_views(behavior, size, slide), n)


def category_top_items(behavior: DataFrame, n: int = 3) -> DataFrame:
    """The `n` most viewed items of each category and UTC day, ties to the smaller item id, ranked without gaps.

    A view counts under the category its own row names. Views are counted per item before ranking, so a hot category
    reaches its task as one row per item.
    """
    pv = page_views(behavior, "item_id", "category_id").dropna(subset=["item_id", "category_id"])
    counts = pv.groupBy(utc_date("ts").alias("day"), "category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day", "category_id").orderBy(F.col("views").desc(), F.col("item_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", "category_id", F.col("rank").cast("int"), "item_id", "views")


def buy_conversion(behavior: DataFrame) -> DataFrame:
    """Per UTC day: users with a page view, those of them who also bought that day, and the share.

    Flags per (day, user) combine on the map side, so a very active user sends one partial row per task.
    """
    b = normalized("behavior")
    rows = behavior.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & b.isin("pv", "buy"))
    per_user = rows.groupBy(utc_date("ts").alias("day"), "user_id").agg(
        F.max((b == "pv").cast("int")).alias("_pv"), F.max((b == "buy").cast("int")).alias("_buy"))
    per_day = per_user.where(F.col("_pv") == 1).groupBy("day").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("_buy").alias("buyers"))
    return per_day.select("day", "viewers", F.col("buyers").cast("long").alias("buyers"),
                          (F.col("buyers") / F.col("viewers")).alias("conversion"))


def traffic_report(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """One row per window: page views, distinct visitors, and the most viewed item with its views."""
    per_item = _views_per_item(behavior, behavior.count(), size)
    # The best item wins on views, then on the smaller id: maximise (views, -item_id).
    known = F.struct(F.col("views").alias("n"), (-F.col("item_id")).alias("neg_item"), F.col("item_id"))
    totals = per_item.groupBy("window_start", "window_end").agg(
        F.sum("views").alias("views"), F.max(F.when(F.col("item_id").isNotNull(), known)).alias("best"))
    out = totals.join(unique_visitors(behavior, size).drop("window_end"), "window_start")
    return out.select("window_start", "window_end", "views", "visitors",
                      F.col("best.item_id").alias("top_item_id"), F.col("best.n").alias("top_item_views"))


def late_share(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Per window of event time, rows behind the zero-delay watermark of arrival order and their share."""
    from eventlens.operators.lateness import watermark_per_row

    rows = behavior.where(F.col("ts").isNotNull()).select("seq", "ts").dropDuplicates(["seq"])
    marked = watermark_per_row(rows, delay_ms=0)
    late = F.col("watermark").isNotNull() & (F.col("ts") < F.col("watermark"))
    per = _hour(marked, size).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("rows_total"), F.count(F.when(late, 1)).alias("rows_late"))
    return per.withColumn("late_share", F.col("rows_late") / F.col("rows_total"))


def clean_behavior(behavior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the raw log. Returns `(clean, quarantine)`; each distinct `seq` lands in exactly one of them.

    A row is valid with a time, an item and a behavior among pv, cart, fav, buy after trimming and lower-casing;
    an unknown user is allowed. Quarantined rows carry the first failed check as `reason`.
    """
    b = normalized("behavior")
    reason = (F.when(F.col("ts").isNull(), F.lit("missing_ts"))
              .when(F.col("item_id").isNull(), F.lit("missing_item_id"))
              .when(b.isNull() | ~b.isin(*VALID_BEHAVIORS), F.lit("bad_behavior")))
    once = behavior.dropDuplicates(["seq"]).withColumn("reason", reason)
    clean = once.where(F.col("reason").isNull()).select(
        "seq", "user_id", "item_id", "category_id", b.alias("behavior"), "ts", utc_date("ts").alias("event_date"))
    quarantine = once.where(F.col("reason").isNotNull()).select(
        "seq", "user_id", "item_id", "category_id", "behavior", "ts", "reason")
    return clean, quarantine


def views_before_ranking(behavior: DataFrame, reached: int | None = None, size: str = HOUR) -> DataFrame:
    """Page views (seq, item_id, window_start, window_end) that arrive before their hour is ranked.

    An hour is ranked as soon as any row, of any behaviour, has a time at or after its end. Rows arrive in the order of
    `seq`; `reached` is the largest time, in microseconds, of the rows before these.
    """
    from eventlens.operators.ordering import max_before

    rows = behavior.where(F.col("ts").isNotNull()).dropDuplicates(["seq"]).select("seq", "ts", "item_id", "behavior")
    marked = _hour(max_before(rows, [], ["seq"], F.col("ts"), "_seen", spread=behavior), size)
    seen = F.greatest("_seen", F.timestamp_micros(F.lit(reached).cast("long")))
    kept = marked.where((normalized("behavior") == "pv") & F.col("item_id").isNotNull() & F.coalesce(seen < F.col("window_end"), F.lit(True)))
    return kept.select("seq", "item_id", "window_start", "window_end")
