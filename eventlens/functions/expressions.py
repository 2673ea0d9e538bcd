"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# White space trimmed from both ends of a field: blank, tab, line feed, vertical tab, form feed, carriage return.
_BLANKS = " \t\n\x0b\f\r"
# Whole epoch seconds: one to ten decimal digits.
_EPOCH_SECONDS = r"^[0-9]{1,10}$"
# A finite decimal number: optional sign, digits with an optional fraction, no exponent, no NaN or Infinity.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove white space (not only U+0020) from both ends, without a regular expression per row."""
    return F.btrim(col_of(c), F.lit(_BLANKS))


def normalized(c: str | Column) -> Column:
    """Trim white space and lower-case: the comparison form of event types such as ' PV' or 'Fail '."""
    return F.lower(strip_blanks(c))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def floor_time(ts: str | Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of `micros` microseconds holding `ts`."""
    u = F.unix_micros(col_of(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def add_micros(ts: str | Column, micros: int | Column) -> Column:
    m = micros if isinstance(micros, Column) else F.lit(micros)
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + m)


def interval_micros(text: str) -> int:
    """Parse '5 seconds', '500 milliseconds', '1 hour', '6 hours', '1 day' into microseconds."""
    amount, unit = text.strip().split(None, 1)
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1, "millisecond": 1_000, "ms": 1_000, "second": 1_000_000, "sec": 1_000_000,
        "minute": 60_000_000, "min": 60_000_000, "hour": 3_600_000_000, "day": MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)


def parse_sensor_line(line: str | Column) -> Column:
    """Parse `id,epoch_seconds,temperature` into a struct with `sensor_id`, `ts`, `temperature` and `reason`.

    Fields are split on commas and trimmed of white space. `reason` is null for a valid line and otherwise names
    the first failed check: field count, id, seconds, temperature.
    """
    parts = F.split(col_of(line), ",", -1)
    n = F.size(parts)
    f_id = strip_blanks(F.get(parts, 0))
    f_sec = strip_blanks(F.get(parts, 1))
    f_temp = strip_blanks(F.get(parts, 2))
    reason = (
        F.when(n != 3, F.lit("field_count"))
        .when(f_id == "", F.lit("empty_id"))
        .when(~f_sec.rlike(_EPOCH_SECONDS), F.lit("bad_seconds"))
        .when(~f_temp.rlike(_DECIMAL), F.lit("bad_temperature"))
    )
    valid = reason.isNull()
    return F.struct(
        F.when(valid, f_id).alias("sensor_id"),
        F.when(valid, F.timestamp_seconds(f_sec.cast("bigint"))).alias("ts"),
        F.when(valid, f_temp.cast("double")).alias("temperature"),
        F.when(valid, f_sec.cast("bigint")).alias("epoch_seconds"),
        reason.alias("reason"),
    )


def double_text(c: str | Column) -> Column:
    """Shortest decimal text that reads back to the same double, with a decimal point and no exponent (66 -> '66.0')."""
    s = col_of(c).cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.rtrim(F.regexp_replace(F.substring_index(s, "E", 1), "[-.]", ""), F.lit("0"))
    power = F.substring_index(s, "E", -1).cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substr(whole, power + 2)
    large = F.concat(F.substr(whole, F.lit(1), power + 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    return F.when(s.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).when(
        s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)
