"""Lets test tables land as files, a few at a time."""

from __future__ import annotations

import glob
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land(df: DataFrame, folder: str, order: str, parts: int, first: int = 0) -> None:
    """Write `df` into `folder` as `parts` Parquet files, split into ranges of `order`, one file per range."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    width = (hi - lo) // parts + 1
    staging = folder + "-staging"
    for b in range(parts):
        part = df.where((F.col(order) >= lo + b * width) & (F.col(order) < lo + (b + 1) * width))
        out = os.path.join(staging, f"b{first + b:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(out)
        for f in glob.glob(os.path.join(out, "*.parquet")):
            os.makedirs(folder, exist_ok=True)
            os.replace(f, os.path.join(folder, f"b{first + b:03d}.parquet"))
