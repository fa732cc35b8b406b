"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A maximal run of characters that are not white space. Java's Unicode white space
# (no-break and ideographic spaces, line and paragraph separators included) plus the
# information separators U+001C..U+001F, which Python's str.split() also splits on.
NON_SPACE = r"(?U)[^\s\x{1c}-\x{1f}]+"

# Leading or trailing white space in the same sense as NON_SPACE.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Emoji block tested by has_emoji: U+1F300 to U+1FAFF. Check marks such as U+2705
# and sparkles U+2728 lie outside it and do not count.
EMOJI_RANGE = r"[\x{1F300}-\x{1FAFF}]"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number: its sign, digits before and after the point, and exponent.
DECIMAL_NUMBER = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"


# A whole number, perhaps with zeros after the point: what stands before the point needs no more than a cast.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.0*)?\z"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used; Spark would repeat it at each place."""
    return F.transform(F.array(value), use)[0]


def _whole_number(text: Column) -> Column:
    """The BIGINT that a decimal text stands for, NULL if it isn't one. Only digits are looked at, so nothing is rounded."""
    def put_together(parts: Column) -> Column:
        sign, before, after, power, kept = (parts[i] for i in range(5))
        exponent = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int")).cast("bigint")
        zeros = exponent + F.length(before) - F.length(kept)
        whole = F.concat(sign, kept, F.repeat(F.lit("0"), F.least(zeros, F.lit(20)).cast("int")))
        return F.when(kept == "", F.lit(0)).when(zeros >= 0, whole.try_cast("bigint"))

    def read(number: Column) -> Column:
        part = lambda group: F.regexp_extract(number, DECIMAL_NUMBER, group)
        parts = F.array(part(1), part(2), part(3), part(4), F.regexp_replace(F.concat(part(2), part(3)), "0+$", ""))
        return F.when(number.rlike(DECIMAL_NUMBER), _once(parts, put_together))

    return _once(text, read)


def lenient_long(c, dtype: T.DataType | None = None) -> Column:
    """Convert an id to BIGINT, turning anything that is not a whole number into NULL.

    Text is stripped of surrounding white space and read as a decimal number, so
    '12', '12.0' and '1e3' give 12, 12 and 1000; '12.5', '1e-30', '#12', 'N/A', '' and
    values outside the 64-bit range give NULL. Never raises, even with ANSI mode on.
    """
    col = _col(c)
    if isinstance(dtype, _INTEGRAL):
        return col.cast("bigint")
    if isinstance(dtype, _FRACTIONAL):
        return F.when(col == F.floor(col), col.try_cast("bigint"))
    text = col.cast("string")
    return F.when(text.rlike(PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("bigint")).otherwise(
        _whole_number(F.regexp_replace(text, EDGE_SPACE, "")))


def lenient_timestamp(c, dtype: T.DataType | None = None) -> Column:
    """Parse a time leniently: text that is not a valid time becomes NULL.

    TIMESTAMP columns pass through. Dates, TIMESTAMP_NTZ and text without an offset
    are read as UTC wall time, whatever the session's time zone.
    """
    col = _col(c)
    if isinstance(dtype, T.TimestampType):
        return col
    text = F.regexp_replace(col.cast("string"), EDGE_SPACE, "")
    # Text that has an offset already is no valid time with a second one.
    return F.coalesce(F.try_to_timestamp(F.concat(text, F.lit("+00:00"))),
                      F.try_to_timestamp(F.concat(text, F.lit(" 00:00:00+00:00"))), F.try_to_timestamp(text))


def flag(cond: Column) -> Column:
    """A 0/1 INT flag; NULL conditions count as 0."""
    return F.coalesce(cond.cast("int"), F.lit(0))


def word_count(c) -> Column:
    """Number of white-space separated words; 0 for NULL, empty or all-space text."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(NON_SPACE)), F.lit(0)).cast("int")


def has_non_space(c) -> Column:
    """True when the text is not NULL and has a character that is not white space."""
    return _col(c).isNotNull() & _col(c).rlike(NON_SPACE)


def code_point_length(c) -> Column:
    """Length in Unicode code points; 0 for NULL."""
    return F.length(F.coalesce(_col(c), F.lit(""))).cast("int")


def has_emoji(*cols) -> Column:
    """1 when any of the texts holds a code point from U+1F300 to U+1FAFF."""
    joined = F.concat_ws("", *[F.coalesce(_col(c), F.lit("")) for c in cols])
    return flag(joined.rlike(EMOJI_RANGE))


def log_size(c) -> Column:
    """ln(1 + x) of a count, with a missing count read as 0."""
    return F.log1p(F.coalesce(_col(c), F.lit(0)).cast("double"))


def utc_date(ts) -> Column:
    """The UTC date of a time, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def day_of_week(ts) -> Column:
    """0 for Monday through 6 for Sunday, in UTC."""
    return F.weekday(utc_date(ts)).cast("int")


def hour_of_day(ts) -> Column:
    """Hour from 0 to 23, in UTC."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday; a NULL time gives 0."""
    return flag(day_of_week(ts) >= 5)


def polarity_from_logits(neg: Column, neu: Column, pos: Column) -> Column:
    """softmax(logits)[positive] - softmax(logits)[negative], computed stably."""
    m = F.greatest(neg, neu, pos)
    en, eu, ep = F.exp(neg - m), F.exp(neu - m), F.exp(pos - m)
    return (ep - en) / (en + eu + ep)


def ratio(num, den) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
