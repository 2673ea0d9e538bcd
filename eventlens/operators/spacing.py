"""Choosing rows at least some time apart: the first row of a key, then always the next one that is far enough away.

This is what a timer does that any row sets while none is running. The choice at one row depends on all before it, yet a
busy key can be split: what a chunk of rows passes on depends only on the time from which it may choose again, and choices
that start from different rows soon meet. So each chunk first works out, for every time at which it may be entered, when
the next chunk may choose again. These few steps are chained per key, and then every chunk makes its choice.

There may be as many keys as rows, so Python is called for batches of many whole groups, which are laid on one line of
time with gaps between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.ordering import CHUNK, KeyedOrder


def map_groups(df: DataFrame, group: Sequence[str], order: Sequence[str], fn: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
               schema: T.StructType) -> DataFrame:
    """Apply `fn(rows, numbers)` to batches of whole groups, sorted by `group` and `order`; `numbers` counts the groups."""
    columns = list(group)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last group, which the next batch may go on with
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            numbers = rows.groupby(columns, sort=False, dropna=False).ngroup().to_numpy()
            whole = int(np.searchsorted(numbers, numbers[-1]))
            held = rows.iloc[whole:]
            if whole:
                yield fn(rows.iloc[:whole], numbers[:whole])
        if held is not None:
            yield fn(held, np.zeros(len(held), np.int64))

    return df.repartition(*group).sortWithinPartitions(*group, *order).mapInPandas(run, schema)


def on_one_line(times: np.ndarray, numbers: np.ndarray, gap: int) -> np.ndarray:
    """The sorted `times` of each group moved behind those of the group before, `gap` after its last one."""
    if not len(times):
        return times
    steps = np.diff(times, prepend=times[0])
    steps[1:][numbers[1:] != numbers[:-1]] = gap
    return np.cumsum(steps)


def next_choices(times: np.ndarray, gap: int) -> np.ndarray:
    """For each of the sorted `times` the number of the first one at least `gap` later, or their count."""
    return np.searchsorted(times, times + gap, "left")


def chunk_steps(times: np.ndarray, numbers: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """(at, free): whoever may choose from a time up to that of row `at` on leaves its group free to choose again at `free`.

    In each group the times at `at` rise, and the first that is not smaller than the time of entry counts. Later entries
    choose nothing.
    """
    line = on_one_line(times, numbers, gap)
    follows = np.append(next_choices(line, gap), len(times))
    ends = np.searchsorted(numbers, numbers, "right")
    last = np.where(follows[:-1] >= ends, np.arange(len(times)), follows[:-1])
    while True:  # each round doubles the length of the chains that are followed
        further = last[last]
        if (further == last).all():
            break
        last = further
    free = times[last] + gap
    # An earlier choice lies before the first row of the group, so nobody enters later than the row that follows the first.
    firsts = np.searchsorted(numbers, numbers, "left")
    entries = np.arange(len(times)) <= follows[firsts]
    same = np.append((numbers[1:] == numbers[:-1]) & (free[1:] == free[:-1]) & entries[1:], False)
    at = np.flatnonzero(entries & ~same)
    return at, free[at]


def spaced(rows: DataFrame, keys: Sequence[str], clock: str, gap: int, spread: DataFrame | None = None) -> DataFrame:
    """The rows of each key that are chosen so that `clock`, a whole number, rises by at least `gap` between them.

    Of rows with the same time the one with the smallest `seq` counts. Rows without a time are never chosen. `spread` is a
    table with the same `clock` that is cheaper to read than `rows`.
    """
    ordered = KeyedOrder(rows.where(F.col(clock).isNotNull()), keys, [clock, "seq"], spread=spread).df
    group = [*keys, CHUNK]
    keyed = [ordered.schema[k] for k in group]

    def steps(rows: pd.DataFrame, numbers: np.ndarray) -> pd.DataFrame:
        times = rows[clock].to_numpy(np.int64)
        at, free = chunk_steps(times, numbers, gap)
        return rows[group].iloc[at].assign(until=times[at], free=free)

    def chain(steps: pd.DataFrame, numbers: np.ndarray) -> pd.DataFrame:
        entered, starts, before, start, free = [], [], (None, None), 0, 0
        for i, (key, chunk, until, then) in enumerate(zip(numbers.tolist(), *[steps[c].tolist() for c in (CHUNK, "until", "free")])):
            if (key, chunk) != before:
                start = free = free if key == before[0] else -(1 << 62)
                before = (key, chunk)
                entered.append(i)
                starts.append(start)
            if free == start <= until:
                free = then
        return steps[group].iloc[entered].assign(start=starts)

    def choose(rows: pd.DataFrame, numbers: np.ndarray) -> pd.DataFrame:
        may = (rows[clock] >= rows["_start"]).to_numpy()
        rows, chosen, at = rows[may], [], 0
        follows = next_choices(on_one_line(rows[clock].to_numpy(np.int64), numbers[may], gap), gap).tolist()
        while at < len(follows):
            chosen.append(at)
            at = follows[at]
        return rows.iloc[chosen].drop(columns=["_start", CHUNK])

    long = lambda *names: [T.StructField(name, T.LongType()) for name in names]
    passed = map_groups(ordered.select(*group, clock), group, [clock], steps, T.StructType([*keyed, *long("until", "free")]))
    starts = map_groups(passed, keys, [CHUNK, "until"], chain, T.StructType([*keyed, *long("start")]))
    starts = starts.select(*[F.col(c).alias(f"_{c}_of_start") for c in group], F.col("start").alias("_start"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}_of_start")) for c in group])
    joined = ordered.join(starts, same).select(*ordered.columns, "_start")
    return map_groups(joined, group, [clock, "seq"], choose, T.StructType([f for f in ordered.schema if f.name != CHUNK]))
