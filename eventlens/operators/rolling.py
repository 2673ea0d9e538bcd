"""Running (rolling) aggregates: one output row per input row, per key in arrival order.

All of them are running sums, counts, maxima or minima, so they go through `ordering.running`, which splits hot
keys into chunks and carries earlier chunks' totals in. Arg-max rows are maxima of structs whose leading fields
decide the order, which keeps them inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators import ordering


def rolling_sum(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """Running total of the non-null values per key; null until the first non-null value."""
    r = ordering.running(df, [key], [order], [("running_sum", "sum", F.col(value))])
    return r


def rolling_extreme(df: DataFrame, key: str, value: str, kind: str = "max", order: str = "seq",
                    keep_first: tuple[str, ...] = ()) -> DataFrame:
    """Running maximum (or minimum) of `value`; the `keep_first` columns keep the key's first row's values."""
    specs = [(f"{kind}_{value}", kind, F.col(value))]
    if keep_first:
        specs.append(("_first", "min", F.struct(F.col(order).alias("o"), *[F.col(c) for c in keep_first])))
    r = ordering.running(df, [key], [order], specs)
    for c in keep_first:
        r = r.withColumn(f"first_{c}", F.col(f"_first.{c}"))
    return r.drop("_first") if keep_first else r


def rolling_extreme_by(df: DataFrame, key: str, value: str, kind: str = "max", order: str = "seq",
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """The earlier-or-current row holding the running extreme of `value`; the earlier row wins ties.

    Adds `holder`, a struct of `order`, `value` and the `carry` columns, null until a non-null value is seen.
    """
    o = F.col(order)
    rank_field = F.col(value) if kind == "max" else -F.col(value)
    holder = F.when(F.col(value).isNotNull(), F.struct(
        rank_field.alias("_v"), (-o).alias("_neg_o"), o.alias(order), F.col(value).alias(value),
        *[F.col(c).alias(c) for c in carry]))
    return ordering.running(df, [key], [order], [("holder", "max", holder)])


def rolling_range(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """Running maximum and minimum of `value` per key."""
    return ordering.running(df, [key], [order], [("max_temp", "max", F.col(value)), ("min_temp", "min", F.col(value))])


def rolling_avg(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """Running mean of the non-null values per key, as running sum over running count."""
    r = ordering.running(df, [key], [order], [("_s", "sum", F.col(value)), ("_c", "count", F.col(value))])
    return r.withColumn("running_avg", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c"))).drop("_s", "_c")


def running_count(df: DataFrame, keys: list[str], order: list[str], out: str = "n") -> DataFrame:
    """Number the rows of each key 1, 2, 3, ... in `order`."""
    return ordering.running(df, keys, order, [(out, "count", F.lit(1))])


def global_index(df: DataFrame, order: str = "seq", out: str = "idx") -> DataFrame:
    """Global arrival index starting at 0: the number of rows with a smaller `order` value."""
    return ordering.running(df, [], [order], [(out, "count", F.lit(1))], exclusive=True)


def count_window_avg(df: DataFrame, key: str, value: str, size: int = 10, slide: int = 2,
                     order: str = "seq") -> DataFrame:
    """On every `slide`-th row of a key, the mean of its last `size` rows (fewer at the start).

    Null values occupy positions but are left out of the mean.
    """
    numbered = running_count(df, [key], [order], "_pos")

    def compute(d: DataFrame, w) -> DataFrame:
        return d.withColumn("avg_temp", F.avg(value).over(w.rowsBetween(-(size - 1), 0)))

    ko = ordering.KeyedOrder(numbered, [key], [order])
    r = ko.neighbors(compute, size - 1)
    return r.where(F.col("_pos") % slide == 0).drop("_pos")
