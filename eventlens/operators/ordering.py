"""Ordered processing without single-task bottlenecks.

Many operators here are defined over an order: rows of one key in arrival order (`seq`), or all rows of a table in
arrival order. A plain `Window.partitionBy(key).orderBy(seq)` sends every row of a key to one task, and a window with
no partition sends the whole table to one task. Either breaks when one key holds a third of the rows.

`KeyedOrder` cuts the order into chunks that hold about equally many rows, at quantiles of the first order column, and
runs every window per `(key, chunk)`. No group is larger than a chunk, whatever the keys and however uneven the order
values are. Exactness across chunks is restored in two ways:

* running aggregates (sum, count, max, min, also over structs for arg-max and as-of lookups) start each chunk with one
  more row that holds the aggregate of the key's earlier chunks;
* neighbour functions (`lag`, `lead`, short row frames) are computed again for the rows at chunk edges, whose
  neighbours are all among the first and last rows of the nearby chunks.

Both are unions and shuffles: nothing is broadcast, and only the cut points reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
_CONST_KEY = "_all"
_CHUNKS_PER_PARTITION = 2


def chunk_count(spark) -> int:
    """Chunks of an order: the setting `eventlens.order.chunks`, or twice the number of shuffle partitions."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(spark.conf.get("eventlens.order.chunks", str(_CHUNKS_PER_PARTITION * partitions)))


def _order_number(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return (F.unix_micros(c) if isinstance(df.schema[column].dataType, T.TimestampType) else c).cast("double")


class KeyedOrder:
    """Rows of `df` ordered by `order` within `keys`, cut into chunks.

    `order` lists the sort columns; the first one (a number or a timestamp) decides the chunk, so rows with equal
    first order values share a chunk. `keys` may be empty for one global order. The cut points are taken from
    `spread`, a table with the same order column that is cheaper to read than `df`, or else from `df`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str], chunks: int | None = None,
                 spread: DataFrame | None = None):
        self.order = list(order)
        self.user_keys = list(keys)
        self.keys = list(keys) or [_CONST_KEY]
        first = self.order[0]
        chunks = chunks or chunk_count(df.sparkSession)
        source = df if spread is None else spread
        shares = [i / chunks for i in range(1, chunks)]
        quantiles = source.agg(F.percentile_approx(_order_number(source, first), shares, 4 * chunks)).first()[0] if shares else None
        base = df if keys else df.withColumn(_CONST_KEY, F.lit(0))
        if quantiles:
            # Null order values sort first.
            placed = base.withColumn("_order", F.coalesce(_order_number(df, first), F.lit(float("-inf"))))
            cuts = [float("-inf"), *sorted(set(quantiles)), float("inf")]
            cut = Bucketizer(splits=cuts, inputCol="_order", outputCol="_cut").transform(placed)
            self.df = cut.withColumn(CHUNK, F.col("_cut").cast("int")).drop("_order", "_cut")
        else:
            self.df = base.withColumn(CHUNK, F.lit(0))

    def reuse(self, df: DataFrame) -> KeyedOrder:
        """The same chunks over `df`, a DataFrame derived from this one that still has the chunk columns."""
        other = KeyedOrder.__new__(KeyedOrder)
        other.__dict__.update(self.__dict__)
        other.df = df
        return other

    def _finish(self, df: DataFrame) -> DataFrame:
        return df.drop(CHUNK, _CONST_KEY)

    # -- running aggregates -----------------------------------------------------------------------------------
    def running(self, specs: Sequence[tuple[str, str, Column]], finish: bool = True,
                exclusive: bool = False) -> DataFrame:
        """Add running aggregates. Each spec is `(name, kind, column)`, kind in sum, count, max, min.

        The frame runs from the key's first row to the current row, or to the row before it when `exclusive`.
        `count` counts non-null values of its column. With `finish=False` the chunk columns stay for `reuse`.
        """
        merge = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
        names = {name: f"_value_{name}" for name, _, _ in specs}
        rows = self.df.withColumns({names[name]: c.isNotNull().cast("long") if kind == "count" else c
                                    for name, kind, c in specs})
        totals = rows.groupBy(*self.keys, CHUNK).agg(*[merge[kind](names[n]).alias(names[n]) for n, kind, _ in specs])
        by_chunk = Window.partitionBy(*self.keys).orderBy(CHUNK)
        earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(*self.keys, CHUNK, F.lag(CHUNK).over(by_chunk).alias("_previous"), *[
            merge[kind](names[n]).over(earlier).alias(names[n]) for n, kind, _ in specs])
        carried = carried.where(F.col("_previous").isNotNull()).drop("_previous")
        both = rows.withColumn("_is_row", F.lit(True)).unionByName(
            carried.withColumn("_is_row", F.lit(False)), allowMissingColumns=True)
        w = Window.partitionBy(*self.keys, CHUNK).orderBy("_is_row", *self.order).rowsBetween(
            Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
        for name, kind, _ in specs:
            total = merge[kind](names[name]).over(w)
            both = both.withColumn(name, F.coalesce(total, F.lit(0)) if kind == "count" else total)
        out = both.where("_is_row").drop("_is_row", *names.values())
        return self._finish(out) if finish else out

    # -- neighbour functions ----------------------------------------------------------------------------------
    def neighbors(self, compute: Callable[[DataFrame, Window], DataFrame], reach: int, finish: bool = True) -> DataFrame:
        """Apply `compute(df, window)`, which adds columns from frames reaching at most `reach` rows away.

        Inside a chunk the window gives the answer. The first and last `reach` rows of every chunk are computed over
        the first and last `2 * reach` rows of all chunks of the key, which hold all their neighbours. Ties in the
        order are broken by the other columns, so both passes see the same order.
        """
        columns = self.df.columns
        order = [*self.order, *[c for c in columns if c not in (*self.order, *self.keys, CHUNK)]]
        group = Window.partitionBy(*self.keys, CHUNK)
        w = group.orderBy(*order)
        placed = compute(self.df, w).withColumn("_place", F.row_number().over(w)).withColumn(
            "_after", F.count(F.lit(1)).over(group) - F.col("_place"))

        def near(r: int) -> Column:
            return (F.col("_place") <= r) | (F.col("_after") < r)

        edges = placed.where(near(2 * reach)).select(*columns, near(reach).alias("_edge"))
        at_edges = compute(edges, Window.partitionBy(*self.keys).orderBy(*order)).where("_edge").drop("_edge")
        out = placed.where(~near(reach)).drop("_place", "_after").unionByName(at_edges)
        return self._finish(out) if finish else out


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], specs: Sequence[tuple[str, str, Column]],
            exclusive: bool = False, spread: DataFrame | None = None) -> DataFrame:
    """Running aggregates per key in `order`; see `KeyedOrder.running`."""
    return KeyedOrder(df, keys, order, spread=spread).running(specs, exclusive=exclusive)


def with_neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   compute: Callable[[DataFrame, Window], DataFrame], reach: int) -> DataFrame:
    """Neighbour window functions per key in `order`; see `KeyedOrder.neighbors`."""
    return KeyedOrder(df, keys, order).neighbors(compute, reach)


def max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
               spread: DataFrame | None = None) -> DataFrame:
    """`out` = maximum of `value` over the earlier rows of the same keys in `order`, null if there are none."""
    return running(df, keys, order, [(out, "max", value)], exclusive=True, spread=spread)


def latest_before(data: DataFrame, control: DataFrame, keys: Sequence[str], time_col: str, seq_col: str,
                  payload: Sequence[str]) -> DataFrame:
    """As-of lookup: for each data row, the control row with the largest `(time, seq)` at or before its time.

    A control row at the same time as a data row counts as earlier. Both inputs carry `time_col`, `seq_col` and
    the `keys`; `payload` columns come from the control side and are null when no control row precedes.
    Implemented as a running maximum of a `(time, seq, payload)` struct over the union of both inputs.
    """
    ctrl = control.select(*keys, time_col, seq_col, *payload).withColumn("_prio", F.lit(0))
    ctrl = ctrl.withColumn("_ctl", F.struct(F.col(time_col).alias("t"), F.col(seq_col).alias("s"),
                                            *[F.col(p).alias(p) for p in payload]))
    dcols = [c for c in data.columns]
    d = data.withColumn("_prio", F.lit(1)).withColumn("_ctl", F.lit(None).cast(ctrl.schema["_ctl"].dataType))
    for p in payload:
        if p not in dcols:
            d = d.withColumn(p, F.lit(None).cast(control.schema[p].dataType))
    for c in dcols:
        if c not in ctrl.columns:
            ctrl = ctrl.withColumn(c, F.lit(None).cast(data.schema[c].dataType))
    both = d.select(*dcols, *[p for p in payload if p not in dcols], "_prio", "_ctl").unionByName(
        ctrl.select(*dcols, *[p for p in payload if p not in dcols], "_prio", "_ctl"))
    res = running(both, keys, [time_col, "_prio", seq_col], [("_last", "max", F.col("_ctl"))])
    res = res.where(F.col("_prio") == 1)
    return res.select(*dcols, *[F.col(f"_last.{p}").alias(f"ctl_{p}") for p in payload],
                      F.col("_last.t").alias("ctl_time"), F.col("_last.s").alias("ctl_seq"))
