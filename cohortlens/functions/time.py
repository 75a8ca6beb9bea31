"""Time-zone, date and duration expressions.

Extract times are local wall-clock readings stored as ``timestamp_ntz``.  Inside
plans an *instant* is kept as a ``timestamp_ntz`` holding the UTC wall clock of
that instant.  Every expression here is therefore independent of the session
time zone; ``as_timestamp`` turns an instant into a zoned ``timestamp`` for
output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def local_to_instant(col: Column, tz: str = "CET") -> Column:
    """Read a wall-clock time in ``tz`` (with daylight saving) as an instant."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), col)


def relabel_as_local(instant: Column, tz: str = "CET") -> Column:
    """Keep the UTC clock reading of an instant and relabel it as ``tz``.

    The instant moves by the zone offset: one hour earlier in winter and two
    in summer for CET.
    """
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), instant)


def instant_date(instant: Column, date_tz: str = "UTC") -> Column:
    """Calendar date of an instant in ``date_tz`` (UTC by default)."""
    if date_tz == "UTC":
        return F.to_date(instant)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(date_tz), instant))


def wall_date(col: Column) -> Column:
    """Calendar date of a wall-clock reading as written."""
    return F.to_date(col)


def written_date(text: Column) -> Column:
    """The date of a time written like ``31-12-2020 23:59``.

    Null for text of any other form and for a day or time that does not exist.
    """
    form = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]\z"
    parts = [F.substring(text, start, length) for start, length in ((7, 4), (4, 2), (1, 2))]
    return F.when(text.rlike(form), F.concat_ws("-", *parts).try_cast("date"))


def date_midnight(date_col: Column) -> Column:
    """A date taken as its UTC midnight, comparable with instants."""
    return date_col.cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: Column, end: Column) -> Column:
    """Signed fractional days from ``start`` to ``end`` (exact, not truncated)."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def as_timestamp(instant: Column) -> Column:
    """A zoned ``timestamp`` for an instant held as its UTC wall clock."""
    return F.make_timestamp(
        F.year(instant), F.month(instant), F.dayofmonth(instant),
        F.hour(instant), F.minute(instant),
        F.extract(F.lit("SECOND"), instant), F.lit("UTC"),
    )


def as_instant(timestamp: Column) -> Column:
    """The UTC wall clock of a zoned ``timestamp``, whatever the session's zone."""
    since = F.make_dt_interval(secs=(F.unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since


def anniversary(date_col: Column, years) -> Column:
    """The date ``years`` calendar years after ``date_col``.

    A 29 February that does not exist in the target year rolls to 1 March.
    ``years`` may be an int or an integer column.
    """
    k = years if isinstance(years, Column) else F.lit(int(years))
    first_of_month = F.make_date(F.year(date_col) + k, F.month(date_col), F.lit(1))
    return F.date_add(first_of_month, F.dayofmonth(date_col) - 1)


def calendar_years(start: Column, end: Column) -> Column:
    """Signed calendar-year length from ``start`` to ``end`` (dates).

    Whole anniversaries of ``start`` passed on the way to ``end``, plus the
    elapsed share of the next anniversary year, counted in days.  Going
    backwards the anniversaries are counted from ``start`` downwards.
    1940-09-01 to 2020-03-01 is 79 + 182/366.
    """
    forward = end >= start
    k0 = F.year(end) - F.year(start)
    a0 = anniversary(start, k0)
    k = (
        F.when(forward & (a0 > end), k0 - 1)
        .when(~forward & (a0 < end), k0 + 1)
        .otherwise(k0)
    )
    step = F.when(forward, F.lit(1)).otherwise(F.lit(-1))
    prev = anniversary(start, k)
    nxt = anniversary(start, k + step)
    share = F.datediff(end, prev).cast("double") / F.datediff(nxt, prev).cast("double")
    return k.cast("double") + F.when(forward, share).otherwise(-share)
