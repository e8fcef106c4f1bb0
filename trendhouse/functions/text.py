"""Column expressions that clean and convert raw text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that a CSV writer or spreadsheet uses for a missing value; matched
# exactly, case-sensitive, with no trimming.  The empty string is missing too.
MISSING_TOKENS = ["NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "<NA>", "#N/A"]

# Integer text, or a number whose fraction is all zeros ("24", "24.0").
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
# ISO 8601 date-time: date, T, time with an optional fraction, optional Z or offset.
ISO_DATETIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})"
                r"(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$")
# Trending dates are written year.day.month with two digits each.
TRENDING_DATE_TEXT = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True unless the text is empty or a missing-value token; null when it is null.

    Long texts are told by their length.  One set for all tokens keeps the generated code small enough to be compiled.
    """
    c = _col(c)
    longest = max(len(token) for token in MISSING_TOKENS)
    return (F.octet_length(c) > longest) | ~c.isin(["", *MISSING_TOKENS])


def is_missing(c: Column | str) -> Column:
    """True when the text is null, empty or a missing-value token."""
    return ~F.coalesce(is_present(c), F.lit(False))


def null_if_missing(c: Column | str) -> Column:
    """The text itself, or null when it is missing."""
    return F.when(is_present(c), _col(c))


def to_integer(c: Column | str, dtype: T.DataType = T.LongType()) -> Column:
    """Integer text or a zero-fraction number as an integer; anything else null.

    Values that do not fit the target type give null as well.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(INTEGER_TEXT), whole.try_cast(dtype))


def to_flag(c: Column | str) -> Column:
    """``true``/``false`` in any letter case as a boolean; anything else null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def is_iso_datetime(c: Column | str) -> Column:
    return _col(c).rlike(ISO_DATETIME)


def is_real_datetime(c: Column | str) -> Column:
    """True for ISO 8601 date-time text that ``iso_to_utc`` can convert: its day and time exist."""
    seconds = F.substring(_col(c), 1, len("yyyy-MM-ddTHH:mm:ss"))
    return is_iso_datetime(c) & seconds.try_cast(T.TimestampNTZType()).isNotNull()


def iso_to_utc(c: Column | str) -> Column:
    """Parse ISO 8601 date-time text to a UTC wall-clock ``timestamp_ntz``.

    The offset, when given, is applied; text without ``Z`` or an offset is
    taken as UTC.  The result does not depend on the session time zone.
    Text that is not ISO 8601 gives null.
    """
    c = _col(c)
    local = F.concat_ws(
        " ", F.regexp_extract(c, ISO_DATETIME, 1),
        F.concat(F.regexp_extract(c, ISO_DATETIME, 2), F.regexp_extract(c, ISO_DATETIME, 3)))
    zone = F.regexp_extract(c, ISO_DATETIME, 4)
    digits = F.regexp_replace(zone, "[^0-9]", "")
    minutes = (F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int"))
    offset = F.when((zone == "") | (zone == "Z"), F.lit(0)).when(
        zone.startswith("-"), -minutes).otherwise(minutes)
    ts = local.try_cast(T.TimestampNTZType())
    return F.when(is_iso_datetime(c), F.timestamp_add("MINUTE", -offset, ts))


def parse_trending_date(c: Column | str) -> Column:
    """``yy.dd.MM`` text (year 20yy) as a date; anything else, or an impossible day, null."""
    c = _col(c)
    return F.when(c.rlike(TRENDING_DATE_TEXT),
                  F.try_to_date(F.concat(F.lit("20"), c), "yyyy.dd.MM"))


def country_of_file(file_name: Column | str) -> Column:
    """The first two characters of a file name, case kept, not validated."""
    return F.substring(_col(file_name), 1, 2)


def snapshot_date_of_file(file_name: Column | str) -> Column:
    """The ``YYYY_MM_DD`` drop date written in a file name, as a date."""
    text = F.regexp_extract(_col(file_name), r"([0-9]{4}_[0-9]{2}_[0-9]{2})", 1)
    return F.try_to_date(text, "yyyy_MM_dd")


def weekday_name(d: Column | str) -> Column:
    """English three-letter day name, ``Mon`` to ``Sun``."""
    return F.date_format(_col(d), "E")
