"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day, hours 00 to 23.
TIME_OF_DAY_REGEX = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# A lap-time text: m:ss.fff or ss.fff, digits only.
LAP_TEXT_REGEX = r"^(?:([0-9]{1,4}):)?([0-5]?[0-9])\.([0-9]{3})$"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one space, surname, exactly as stored; NULL if either is NULL."""
    return F.concat(_c(forename), F.lit(" "), _c(surname))


def valid_time_of_day(time_text: str | Column) -> Column:
    """True when the text is a strict ``HH:mm:ss`` time of day."""
    return _c(time_text).rlike(TIME_OF_DAY_REGEX)


def seconds_of_day(time_text: str | Column) -> Column:
    """Seconds since midnight of a strict ``HH:mm:ss`` text, else NULL."""
    t = _c(time_text)
    return F.when(valid_time_of_day(t),
                  F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 4, 2).cast("int") * 60
                  + F.substring(t, 7, 2).cast("int"))


def utc_timestamp(date: str | Column, seconds: Column) -> Column:
    """The UTC instant ``seconds`` after midnight of a date, computed from epoch
    arithmetic so the session time zone cannot shift it."""
    return F.timestamp_seconds(F.unix_date(_c(date)).cast("bigint") * 86400 + seconds)


def race_timestamp(date: str | Column, time_text: str | Column) -> Column:
    """UTC race start from a date and a ``HH:mm:ss`` text.

    NULL when the date is NULL or the time is not a valid time of day
    (``\\N``, empty, ``TBC``, ``14:10``, ``25:00:00``); never an error and never
    defaulted to midnight.
    """
    return utc_timestamp(date, seconds_of_day(time_text))


def calculated_points(position: str | Column) -> Column:
    """Position-based score on one scale for every era: 10 for a win, 1 for tenth."""
    return (F.lit(11) - _c(position)).cast("int")


def lap_text_to_ms(text: str | Column) -> Column:
    """``m:ss.fff`` or ``ss.fff`` (surrounding spaces ignored) to milliseconds.

    Anything else (empty, ``\\N``, ``DNF``, ``1:75.000``, ``1:02.5``) gives NULL.
    """
    t = F.trim(_c(text))
    ok = t.rlike(LAP_TEXT_REGEX)
    minutes = F.coalesce(F.regexp_extract(t, LAP_TEXT_REGEX, 1).try_cast("bigint"), F.lit(0))
    seconds = F.regexp_extract(t, LAP_TEXT_REGEX, 2).try_cast("bigint")
    frac_text = F.regexp_extract(t, LAP_TEXT_REGEX, 3)
    frac_ms = F.round(F.concat(F.lit("0."), frac_text).try_cast("double") * 1000).cast("bigint")
    return F.when(ok, (minutes * 60000 + seconds * 1000 + frac_ms).cast("int"))


def with_lineage(df, data_source: str, file_date: str | None):
    """Constant lineage columns: where the rows came from and which delivery."""
    cols = {"data_source": F.lit(data_source).cast("string")}
    if file_date is not None:
        cols["file_date"] = F.lit(file_date).cast("string")
    return df.withColumns(cols)


def audit_time(now=None) -> Column:
    """Load-time stamp; a fixed ``now`` makes reruns repeatable in checks."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def in_ranges(column: str | Column, ranges) -> Column:
    """True when the value lies in any of the inclusive ``(low, high)`` ranges."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | _c(column).between(lo, hi)
    return cond
