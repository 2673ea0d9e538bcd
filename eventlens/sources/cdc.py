"""Change-data capture over landed change envelopes of a source table `accounts(id, name)`.

Envelopes carry `before` and `after` row images, an operation (`r` snapshot read, `c` create, `u` update,
`d` delete), a source time in milliseconds and a log sequence number. Redeliveries repeat a `log_offset` exactly;
deletes are followed by a tombstone with a null payload; a few payloads are not valid JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import ordering

ROW_IMAGE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
ENVELOPE = T.StructType([
    T.StructField("before", ROW_IMAGE),
    T.StructField("after", ROW_IMAGE),
    T.StructField("source", T.StructType([T.StructField("lsn", T.LongType())])),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])
OPS = ("r", "c", "u", "d")


def _parsed(envelopes: DataFrame) -> DataFrame:
    once = envelopes.dropDuplicates(["log_offset"]).where(F.col("payload").isNotNull())
    # The parser stops after the first value of a text. Inside brackets the whole text must parse, as one element.
    inside = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    found = F.from_json(inside, T.ArrayType(ENVELOPE), strict)
    env = F.when(F.size(found) == 1, F.get(found, F.lit(0)))
    return once.select("log_offset", "topic_part", "payload", env.alias("e"))


def _is_object() -> F.Column:
    return F.col("e").isNotNull()


def _valid(p: DataFrame) -> F.Column:
    """True for a JSON object with a known operation, false otherwise (never null)."""
    return _is_object() & F.coalesce(F.col("e.op").isin(*OPS), F.lit(False))


def parse_changes(envelopes: DataFrame) -> DataFrame:
    """Typed change rows, one per distinct `log_offset` with a usable payload.

    Columns: `log_offset, topic_part, op, before, after, source_ts, lsn`; tombstones and redeliveries are dropped.
    """
    p = _parsed(envelopes)
    ok = p.where(_valid(p))
    return ok.select("log_offset", "topic_part", F.col("e.op").alias("op"), F.col("e.before").alias("before"),
                     F.col("e.after").alias("after"), F.timestamp_millis("e.ts_ms").alias("source_ts"),
                     F.col("e.source.lsn").alias("lsn"))


def quarantined_changes(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose payload is not JSON or has no known operation: `log_offset, reason, payload`."""
    p = _parsed(envelopes)
    reason = F.when(_is_object(), F.lit("unknown_op")).otherwise(F.lit("invalid_json"))
    return p.where(~_valid(p)).select("log_offset", reason.alias("reason"), "payload")


def change_key(op: str = "op") -> F.Column:
    """The id a change concerns: the before image's for deletes, the after image's otherwise."""
    return F.when(F.col(op) == "d", F.col("before.id")).otherwise(F.col("after.id"))


def materialize(changes: DataFrame) -> DataFrame:
    """Current table contents: per id the change with the largest `log_offset` wins; a delete removes the row."""
    last = changes.groupBy(change_key().alias("id")).agg(
        F.max_by(F.struct(F.col("op"), F.col("after.name").alias("name")), F.col("log_offset")).alias("last"))
    return last.where(F.col("last.op") != "d").select("id", F.col("last.name").alias("name"))


def history(changes: DataFrame) -> DataFrame:
    """Every version of each row with the time it was valid: `id, log_offset, name, valid_from, valid_to, is_current`.

    A read, insert or update starts a version and the id's next change of any kind ends it; a delete starts none.
    Changes follow each other by `log_offset`. Changes without an id are left out.
    """
    rows = changes.select(change_key().alias("id"), "log_offset", "op", F.col("after.name").alias("name"),
                          F.col("source_ts").alias("valid_from")).where("id is not null")

    def ends(d: DataFrame, w) -> DataFrame:
        following = F.lead(F.struct("valid_from")).over(w)  # a struct, as the next change may have no time
        return d.withColumn("_next", following)

    r = ordering.with_neighbors(rows, ["id"], ["log_offset"], ends, 1).where("op <> 'd'")
    return r.select("id", "log_offset", "name", "valid_from", F.col("_next.valid_from").alias("valid_to"),
                    F.col("_next").isNull().alias("is_current"))


def keyless_bag(changes: DataFrame) -> DataFrame:
    """Contents read without a key: a bag where an update retracts the old row and adds the new one.

    Each change becomes signed row images (+1 after, -1 before); rows with a positive total remain, with their
    multiplicity as `copies`.
    """
    add = F.struct(F.lit(1).alias("w"), F.col("after.id").alias("id"), F.col("after.name").alias("name"))
    remove = F.struct(F.lit(-1).alias("w"), F.col("before.id").alias("id"), F.col("before.name").alias("name"))
    signed = (F.when(F.col("op").isin("r", "c"), F.array(add))
              .when(F.col("op") == "d", F.array(remove))
              .otherwise(F.array(remove, add)))
    rows = changes.select(F.explode(signed).alias("x")).select("x.*")
    bag = rows.groupBy("id", "name").agg(F.sum("w").alias("copies"))
    return bag.where(F.col("copies") > 0).select("id", "name", F.col("copies").cast("long"))
