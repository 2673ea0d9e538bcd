"""Users with their occupations, live: a left join of two streams that withdraws rows when a match arrives.

Spark's own stream joins give the unmatched rows only once no match can come any more. Here the state store keeps the
profiles and occupations of each user. A profile without an occupation appears at once, and its first match withdraws that
row. Inserts and withdrawals are appended to a log; the inserts less the withdrawals are the current table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from eventlens.streaming.common import append_to, by_key_group, plain_values, read_landing

CHANGES = "user_id long, user_name string, work string, copies long"
_STATE = "user_id array<long>, is_profile array<boolean>, value array<string>"


def _joined(names: list, works: list) -> Counter:
    """The rows of one user and how many there are of each."""
    return Counter({(name, work): n * m for name, n in Counter(names).items() for work, m in (Counter(works) or Counter([None])).items()})


def _follow(_group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    new = pd.concat(parts)
    new = [plain_values(new["user_id"], whole=True), new["is_profile"].tolist(), plain_values(new["value"])]
    old = list(map(list, state.get)) if state.exists else [[], [], []]
    users = {user: ([], []) for user in new[0]}  # the names and occupations of those who change

    def add(rows: list[list]) -> dict:
        for user, is_profile, value in zip(*rows):
            if user in users:
                users[user][0 if is_profile else 1].append(value)
        return {user: _joined(*both) for user, both in users.items()}

    before, after = add(old), add(new)
    state.update(tuple(a + b for a, b in zip(old, new)))
    changes = [(user, *row, after[user][row] - before[user][row]) for user in users for row in {**before[user], **after[user]}
               if after[user][row] != before[user][row]]
    if changes:
        yield pd.DataFrame(changes, columns=["user_id", "user_name", "work", "copies"]).astype({"user_id": "Int64"})


def work_changes(profiles: DataFrame, works: DataFrame) -> DataFrame:
    """(user_id, user_name, work, copies): rows inserted, or withdrawn if `copies` is negative, from two streams."""
    side = lambda df, value, is_profile: df.select("user_id", F.col(value).alias("value"), F.lit(is_profile).alias("is_profile"))
    both = side(profiles, "user_name", True).union(side(works, "work", False))
    return by_key_group(both, "user_id").applyInPandasWithState(_follow, CHANGES, _STATE, "append", "NoTimeout")


def start(spark: SparkSession, profiles: str, works: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Log the changes from profiles landing in one folder and occupations landing in another to the table `target`."""
    changes = work_changes(read_landing(spark, "user_profiles", profiles, max_files_per_trigger),
                           read_landing(spark, "user_works", works, max_files_per_trigger))
    return append_to(changes, target, checkpoint, available_now)


def read_user_works(spark: SparkSession, target: str) -> DataFrame:
    """The current table (user_id, user_name, work), with repeated rows."""
    log = spark.read.schema(CHANGES).parquet(target)
    left = log.groupBy("user_id", "user_name", "work").agg(F.sum("copies").alias("n")).where("n > 0")
    return left.select("user_id", "user_name", "work", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("col")
