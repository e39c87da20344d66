"""Scalar column expressions shared by the reports and jobs.

Everything here builds JVM-side Column expressions, so it stays inside whole-stage
code generation; nothing runs per row in Python.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL_YEARS = "all"

# Environment variable through which a scheduler pins the logical run clock, so
# that a rerun or back-fill of a past day computes what that day's run computed.
AS_OF_ENV = "PANTAU_AS_OF"

_INTEGER_TEXT = re.compile(r"-?\d+")


def parse_year(year) -> int | None:
    """Validate the year parameter: ``'all'`` gives None, else an integer year.

    Accepts an int or a string of decimal digits. Anything else raises ValueError,
    so a value can never reach a filter as text.
    """
    if isinstance(year, bool):
        raise ValueError(f"year must be 'all' or an integer, not {year!r}")
    if isinstance(year, int):
        return year
    if isinstance(year, str):
        if year == ALL_YEARS:
            return None
        if _INTEGER_TEXT.fullmatch(year):
            return int(year)
    raise ValueError(f"year must be 'all' or an integer, not {year!r}")


def year_label(year) -> str:
    """The text stored in chart rows for a year parameter: 'all' or the year."""
    value = parse_year(year)
    return ALL_YEARS if value is None else str(value)


def as_of_timestamp(as_of=None) -> dt.datetime:
    """The run clock as a naive UTC datetime.

    Accepts a datetime, a date (midnight), or ISO text such as '2026-12-31' or
    '2026-12-31 00:00:00'. Aware datetimes are converted to UTC. Without a value
    the clock is the PANTAU_AS_OF environment variable when set, else now.
    """
    if as_of is None:
        pinned = os.environ.get(AS_OF_ENV)
        if pinned:
            return as_of_timestamp(pinned)
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    if isinstance(as_of, str):
        return as_of_timestamp(dt.datetime.fromisoformat(as_of.replace("Z", "+00:00")))
    raise TypeError(f"as_of must be a datetime, date or ISO text, not {as_of!r}")


def run_date_parts(as_of=None) -> tuple[dt.date, int]:
    """The run date (the feed's cut-off date) and its year."""
    ts = as_of_timestamp(as_of)
    return ts.date(), ts.year


def stamp_modified(df, as_of=None, column: str = "moddate"):
    """``df`` with ``column`` set to the run clock as a TIMESTAMP.

    The clock is passed as an aware UTC datetime, so the stored instant does not
    depend on the time zone of the machine that builds the plan.
    """
    instant = as_of_timestamp(as_of).replace(tzinfo=dt.timezone.utc)
    return df.withColumn(column, F.lit(instant).cast(T.TimestampType()))


def percent_share(part: Column, total: Column) -> Column:
    """100 * part / total as an INT, exactly rounded half away from zero.

    Integer arithmetic on DECIMAL(38,0): round(100a/t) = sign * floor((200|a| + |t|)
    / (2|t|)). The floor is taken with an exact remainder, so shares near .5 never
    depend on floating point. NULL when either side is NULL or the total is 0; a
    share too large for INT is NULL as well.
    """
    a = part.cast(T.DecimalType(38, 0))
    t = total.cast(T.DecimalType(38, 0))
    numerator = F.abs(a) * F.lit(200) + F.abs(t)
    denominator = F.abs(t) * F.lit(2)
    quotient = (numerator - numerator % denominator) / denominator
    signed = quotient * F.signum(a) * F.signum(t)
    return (F.when(t.isNull() | (t == 0) | a.isNull(), F.lit(None))
            .otherwise(signed.try_cast(T.IntegerType())))


def blank_to_null(text: Column) -> Column:
    """Empty or all-white-space text becomes NULL; anything else is kept as is."""
    return F.when(text.rlike(r"^\s*$"), F.lit(None).cast(T.StringType())).otherwise(text)


def reads_exactly(text: Column, data_type: T.DataType) -> Column:
    """True when non-blank text converts to ``data_type`` without loss.

    Integers must be whole numbers in range ('12.0' and 'Des' fail). Decimals
    must fit and must not need rounding ('1.005' fails for DECIMAL(20,2), and
    local notation such as '1.234.567,00' fails). NULL or blank text is true:
    a missing value is not a bad value.
    """
    value = blank_to_null(text)
    typed = value.try_cast(data_type)
    if isinstance(data_type, T.DecimalType):
        wide = value.try_cast(T.DecimalType(38, 18))
        ok = typed.isNotNull() & (wide == typed.cast(T.DecimalType(38, 18)))
    else:
        ok = typed.isNotNull()
    return value.isNull() | ok
