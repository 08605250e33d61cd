"""Calendar expressions and calendar tables.

Spark numbers weekdays 1 = Sunday .. 7 = Saturday in ``dayofweek``; the
helpers here speak Monday-to-Friday and hide that numbering.  Calendars are
generated with ``sequence`` from bounds that Spark derives from the data, so
a calendar has one row per day or month of the range and never more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import col_


def is_weekday(d: Column | str) -> Column:
    """Monday to Friday; holidays are not considered."""
    return F.dayofweek(col_(d)).between(2, 6)


def iso_weekday(d: Column | str) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(col_(d)) + F.lit(5)) % 7 + 1).cast("int")


def month_start(d: Column | str) -> Column:
    return F.trunc(col_(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(col_(d))


def last_weekday_of_month(d: Column | str) -> Column:
    """The latest Monday-to-Friday date of the month holding ``d``."""
    end = F.last_day(col_(d))
    dow = F.dayofweek(end)
    # Saturday steps back one day, Sunday two; weekdays stay.
    return F.date_sub(end, F.when(dow == 7, 1).when(dow == 1, 2).otherwise(0))


def period_bounds(d: Column | str, grain: str) -> tuple[Column, Column]:
    """First and last day of the day or month holding ``d``."""
    d = col_(d)
    if grain == "day":
        return d, d
    if grain == "month":
        return month_start(d), month_end(d)
    raise ValueError(f"unknown grain {grain!r}")


def widen_range(start: dt.date | None, end: dt.date | None, grain: str):
    """Snap an inclusive date range outwards to whole periods of ``grain``."""
    if start is None or end is None:
        return start, end
    if grain == "day":
        return start, end
    if grain != "month":
        raise ValueError(f"unknown grain {grain!r}")
    first = start.replace(day=1)
    nxt = (end.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def day_calendar(bounds: DataFrame, start: str = "start", end: str = "end",
                 name: str = "date") -> DataFrame:
    """One row per day between the bounds columns of a one-row frame.

    An empty or inverted range gives no rows (``sequence`` would otherwise
    count backwards).
    """
    return (bounds
            .where(F.col(start).isNotNull() & F.col(end).isNotNull()
                   & (F.col(start) <= F.col(end)))
            .select(F.explode(F.sequence(F.col(start), F.col(end),
                                         F.expr("interval 1 day"))).alias(name)))


def month_calendar(bounds: DataFrame, start: str = "start", end: str = "end",
                   name: str = "month") -> DataFrame:
    """One row per calendar month (its first day) touched by the bounds."""
    b = bounds.select(month_start(start).alias("_s"), month_start(end).alias("_e"))
    return (b.where(F.col("_s").isNotNull() & F.col("_e").isNotNull()
                    & (F.col("_s") <= F.col("_e")))
            .select(F.explode(F.sequence("_s", "_e", F.expr("interval 1 month")))
                    .alias(name)))


def literal_calendar(spark, start: dt.date, end: dt.date, grain: str,
                     name: str = "period_start") -> DataFrame:
    """Calendar of a parameter range: one row per day or month in it."""
    bounds = spark.range(1).select(F.lit(start).alias("start"), F.lit(end).alias("end"))
    if grain == "day":
        return day_calendar(bounds, name=name)
    return month_calendar(bounds, name=name)


def business_days(bounds: DataFrame, start: str = "start", end: str = "end",
                  name: str = "date") -> DataFrame:
    """Every Monday-to-Friday date in an inclusive range."""
    return day_calendar(bounds, start, end, name).where(is_weekday(name))


def month_end_weekdays(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """(month, last_weekday) for every month touched by the range."""
    months = month_calendar(bounds, start, end, "month")
    return months.select("month", last_weekday_of_month("month").alias("last_weekday"))


def date_bounds(df: DataFrame, c: str) -> DataFrame:
    """One-row frame with the smallest and largest non-NULL value of ``c``."""
    return df.agg(F.min(c).alias("start"), F.max(c).alias("end"))


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
ISO_TIMESTAMP_ZULU = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_date(text: Column | str) -> Column:
    """A yyyy-MM-dd date, NULL when the text is anything else or impossible."""
    t = col_(text)
    return F.when(t.rlike(ISO_DATE), t.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional fraction, or
    'yyyy-MM-ddTHH:mm:ssZ' read as that wall-clock time; NULL otherwise."""
    t = col_(text)
    return (F.when(t.rlike(ISO_TIMESTAMP), t.try_cast("timestamp_ntz"))
            .when(t.rlike(ISO_TIMESTAMP_ZULU),
                  F.regexp_replace(F.regexp_replace(t, "T", " "), "Z", "")
                  .try_cast("timestamp_ntz")))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (no time zone), independent of the
    session and process time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# Warehouse date/time format tokens and their Spark pattern equivalents,
# longest first so 'HH24' is read before 'HH'.
WAREHOUSE_FORMAT_TOKENS = [("YYYY", "yyyy"), ("HH24", "HH"), ("FF6", "SSSSSS"), ("FF", "SSSSSS"),
                           ("MON", "MMM"), ("MM", "MM"), ("DD", "dd"), ("HH", "hh"),
                           ("MI", "mm"), ("SS", "ss")]


def spark_pattern(warehouse_format: str) -> str:
    """Translate a warehouse-style format ('YYYY-MM-DD HH24:MI:SS') into a
    Spark datetime pattern ('yyyy-MM-dd HH:mm:ss')."""
    out, i = [], 0
    while i < len(warehouse_format):
        for token, pattern in WAREHOUSE_FORMAT_TOKENS:
            if warehouse_format.startswith(token, i):
                out.append(pattern)
                i += len(token)
                break
        else:
            ch = warehouse_format[i]
            out.append(f"'{ch}'" if ch.isalpha() else ch)
            i += 1
    return "".join(out)


def parse_with_format(text: Column | str, warehouse_format: str, kind: str = "date") -> Column:
    """Parse text with a warehouse-style format; NULL when it does not fit.
    ``kind`` is 'date' or 'timestamp' (wall-clock, no time zone)."""
    ts = F.try_to_timestamp(col_(text), F.lit(spark_pattern(warehouse_format)))
    return ts.cast("date") if kind == "date" else ts.cast("timestamp_ntz")
