"""File sources: text lines, typed headerless CSV tables, and landing folders read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under `path`, in column `value`."""
    return spark.read.text(path)


NULL_MARK = "\\N"


def csv_table(spark: SparkSession, name: str, schema: T.StructType | str, path: str, sep: str = ",",
              null_value: str = NULL_MARK) -> DataFrame:
    """Register a typed, headerless UTF-8 CSV file as the SQL table `name` and return it.

    The schema is given, never inferred; rows that do not fit it fail the read instead of turning into nulls.
    Nulls are written as `null_value`, so an empty string and a null stay distinct.
    """
    df = (spark.read.schema(schema).option("header", "false").option("sep", sep).option("encoding", "UTF-8")
          .option("mode", "FAILFAST").option("multiLine", "true").option("escape", '"')
          .option("nullValue", null_value)
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    df.createOrReplaceTempView(name)
    return df


def write_csv(df: DataFrame, path: str, sep: str = ",", null_value: str = NULL_MARK) -> None:
    """Write a headerless CSV that `csv_table` reads back unchanged (quoted where needed)."""
    (df.write.mode("overwrite").option("header", "false").option("sep", sep).option("escape", '"')
     .option("nullValue", null_value).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Unbounded stream of text lines from files landing in `folder`, a few files per micro-batch."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(folder)


def register(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as the SQL table `name`."""
    df.createOrReplaceTempView(name)
    return df
