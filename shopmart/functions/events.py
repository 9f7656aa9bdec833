"""Column expressions over shop events, shared by every job.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns an event must carry to be analysed.
REQUIRED_COLUMNS = ("product_id", "category_id", "price", "user_id")

# The four event types of the shop, in funnel order.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

_MICROS_PER_DAY = 86_400_000_000


def is_clean() -> Column:
    """True for events with product, category, price and user present and a price that is not NaN."""
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan(F.col("price"))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalized_type(col: str = "event_type") -> Column:
    """Event type with surrounding white space removed and lower-cased ('  VIEW' -> 'view')."""
    return F.lower(strip_space(F.col(col)))


def normalized_brand(col: str = "brand") -> Column:
    """Brand with surrounding white space removed and lower-cased; null when empty."""
    b = F.lower(strip_space(F.col(col)))
    return F.when(b != "", b)


def is_type(name: str, col: str = "event_type") -> Column:
    return normalized_type(col) == F.lit(name)


def utc_day(col: str = "event_time") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(F.col(col)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week_monday(col: str = "event_time") -> Column:
    """Monday (UTC) of the week holding a timestamp; 1970-01-01 was a Thursday."""
    days = F.floor(F.unix_micros(F.col(col)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
