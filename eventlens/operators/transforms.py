"""Stateless row operators: projection, filtering, repetition, routing, redistribution, unions and line parsing.

None of them needs an order or state, so they run unchanged on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.expressions import parse_sensor_line


def project(df: DataFrame, *exprs: str | Column) -> DataFrame:
    """One output row per input row: field extraction or pass-through."""
    return df.select(*exprs)


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keep the rows matching `predicate` (pushed down to the scan where it can be)."""
    return df.where(predicate)


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Emit `times` copies of each row (0 drops it); `times` is a Column computed from the row."""
    n = F.greatest(F.coalesce(times.cast("int"), F.lit(0)), F.lit(0))
    return df.withColumn("_copies", F.array_repeat(F.lit(1), n)).select(
        *df.columns, F.explode("_copies").alias("_c")).drop("_c")


def route_by_threshold(df: DataFrame, value: str, limit: float = 30.0, high: str = "high",
                       low: str = "low") -> DataFrame:
    """`route` = `high` when `value` > limit, otherwise `low` (the limit itself and nulls are low)."""
    return df.withColumn("route", F.when(F.col(value) > limit, F.lit(high)).otherwise(F.lit(low)))


def redistribute(df: DataFrame, mode: str, n: int, key: str | None = None, seed: int = 17) -> DataFrame:
    """Lay the same rows out differently: by `key`, at random, evenly, or onto fewer partitions.

    `random` hashes the row content with a seed instead of drawing random numbers, so a retried task sends every
    row to the same partition as the first attempt and no row is lost or doubled.
    """
    if mode == "key":
        return df.repartition(n, key)
    if mode == "random":
        return df.repartition(n, F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)))
    if mode == "even":
        return df.repartition(n)
    if mode == "fewer":
        return df.coalesce(n)
    raise ValueError(f"unknown mode {mode!r}")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name: nothing is de-duplicated."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_tagged(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str,
                   side: str = "side") -> DataFrame:
    """Carry two differently shaped inputs in one DataFrame; filter on `side` to take either back out."""
    return left.withColumn(side, F.lit(left_tag)).unionByName(
        right.withColumn(side, F.lit(right_tag)), allowMissingColumns=True)


def parse_sensor_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse `id,epoch_seconds,temperature` lines. Adds `sensor_id`, `ts`, `temperature`, `epoch_seconds` and
    `reason` (null for a valid line); use `valid_lines` / `invalid_lines` to split."""
    parsed = lines.withColumn("_p", parse_sensor_line(line))
    return parsed.select(*lines.columns, "_p.sensor_id", "_p.ts", "_p.temperature", "_p.epoch_seconds", "_p.reason")


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())
