"""Text renderings of times and clicks.

Times render in UTC from epoch milliseconds with integer arithmetic only, so the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_millis_text(ms: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` in UTC: the fraction is the milliseconds without
    trailing zeros but with at least one digit (1000 gives ``...00:00:01.0``,
    3100 gives ``...00:00:03.1``). Null stays null."""
    days = F.floor(ms / F.lit(DAY_MS)).cast("int")
    of_day = F.pmod(ms, F.lit(DAY_MS))
    date = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")
    hh = F.floor(of_day / F.lit(3_600_000))
    mm = F.floor(F.pmod(of_day, F.lit(3_600_000)) / F.lit(60_000))
    ss = F.floor(F.pmod(of_day, F.lit(60_000)) / F.lit(1000))
    frac = F.regexp_replace(F.lpad(F.pmod(of_day, F.lit(1000)).cast("string"), 3, "0"), "0{1,2}$", "")
    return F.concat(date, F.lit(" "), _two(hh), F.lit(":"), _two(mm), F.lit(":"), _two(ss), F.lit("."), frac)


def utc_hour_folder(ms: Column) -> Column:
    """Hour bucket name ``yyyy-MM-dd--HH`` of an epoch-millisecond time, in UTC."""
    days = F.floor(ms / F.lit(DAY_MS)).cast("int")
    hh = F.floor(F.pmod(ms, F.lit(DAY_MS)) / F.lit(3_600_000))
    date = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")
    return F.concat(date, F.lit("--"), _two(hh))


def or_null_text(c: Column) -> Column:
    """The value, or the text ``null`` when it is null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def render_click(user: Column, url: Column, ts_ms: Column) -> Column:
    """A click as ``Event{user='U', url='L', timestamp=T}``; nulls print as ``null``."""
    return F.concat(
        F.lit("Event{user='"),
        or_null_text(user),
        F.lit("', url='"),
        or_null_text(url),
        F.lit("', timestamp="),
        or_null_text(utc_millis_text(ts_ms)),
        F.lit("}"),
    )
