"""Date and time expressions.

Order and ship times arrive as text.  A text is a valid time when, after
trimming white space, it is a real calendar time in one of the accepted
layouts; anything else (empty, ``N/A``, 30 February, other styles) is null.
Parsing is strict and JVM-side, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of order and ship times: US style with optional leading
# zeros and optional seconds, ISO date-time, and ISO date alone.
TIME_FORMATS: tuple[str, ...] = (
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)


WHITE_SPACE = " \t\n\x0b\f\r"


def parse_time(text: Column | str, formats: tuple[str, ...] = TIME_FORMATS) -> Column:
    """Parse a time text leniently: the first layout that fits wins, else null."""
    trimmed = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))
    return F.coalesce(*[F.try_to_timestamp(trimmed, F.lit(fmt)) for fmt in formats])


def parse_date(text: Column | str, formats: tuple[str, ...] = TIME_FORMATS) -> Column:
    """Calendar date of a time text, null when the text does not parse."""
    return F.to_date(parse_time(text, formats))


def padded_day_name(date: Column) -> Column:
    """English weekday name, right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(date, "EEEE"), 9, " ")


def padded_month_name(date: Column) -> Column:
    """English month name, right-padded with blanks to nine characters."""
    return F.rpad(F.date_format(date, "MMMM"), 9, " ")


def day_of_week_sunday0(date: Column) -> Column:
    """Day of the week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(date) - 1).cast("int")


def is_weekend(date: Column) -> Column:
    """1 on Saturday or Sunday, else 0."""
    return F.when(F.dayofweek(date).isin(1, 7), 1).otherwise(0).cast("int")


def year_month(date: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(date, "yyyy-MM")


def year_quarter(date: Column) -> Column:
    """``yyyy-q`` label of a date, e.g. ``2022-3``."""
    return F.concat(F.year(date).cast("string"), F.lit("-"), F.quarter(date).cast("string"))


def season(date: Column) -> Column:
    """Meteorological season of the northern hemisphere."""
    m = F.month(date)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .otherwise("Fall")
    )


def fiscal_year(date: Column, start_month: int = 1) -> Column:
    """Fiscal year of a date for a fiscal year starting in ``start_month``.

    With the default start in January it equals the calendar year.
    """
    y = F.year(date)
    if start_month == 1:
        return y.cast("int")
    return F.when(F.month(date) >= start_month, y + 1).otherwise(y).cast("int")
