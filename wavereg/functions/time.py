"""Date and time expressions for summaries and the freshness report.

All of them give the same text whatever the session time zone is: an
instant is first shifted so that the session renders its UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: Column | str) -> Column:
    """A timestamp whose session rendering is ``ts``'s UTC wall clock."""
    return F.to_utc_timestamp(_col(ts), F.current_timezone())


def to_second(ts: Column | str) -> Column:
    """Truncate an instant to the whole second."""
    return F.date_trunc("second", _col(ts))


def iso_utc(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` of an instant, to the second."""
    return F.concat(F.date_format(utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def local_time(ts: Column | str, zone: str) -> Column:
    """The instant in ``zone`` as ``MMMM d, yyyy hh:mm:ss a`` in US English."""
    zoned = F.from_utc_timestamp(utc_wall(ts), F.lit(zone))
    return F.date_format(zoned, "MMMM d, yyyy hh:mm:ss a")


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))


def whole_units(later: Column | str, earlier: Column | str, micros: int) -> Column:
    """Whole units of ``micros`` microseconds from ``earlier`` to ``later``,
    rounded down."""
    between = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return ((between - F.pmod(between, F.lit(micros))) / F.lit(micros)).cast("long")


def hours_since(ts: Column | str, now: Column | str) -> Column:
    """Age in hours to one decimal, rounding half up on whole milliseconds."""
    ms = millis_between(now, ts)
    return (F.floor((ms + F.lit(180000)) / F.lit(360000)) / F.lit(10.0)).cast("double")


def next_refresh(ts: Column | str, minutes: int = 60) -> Column:
    """The time the next refresh is due."""
    return F.timestamp_add("MINUTE", F.lit(minutes), _col(ts))


def refresh_countdown(due: Column | str, now: Column | str) -> Column:
    """Time left as ``MM:SS`` within the hour, or ``Updating...`` once due."""
    left = millis_between(due, now)
    minutes = F.floor(F.pmod(left, F.lit(3600000)) / F.lit(60000)).cast("int")
    seconds = F.floor(F.pmod(left, F.lit(60000)) / F.lit(1000)).cast("int")
    return F.when(left <= 0, F.lit("Updating...")).otherwise(
        F.format_string("%02d:%02d", minutes, seconds))


def format_count(n: Column | str) -> Column:
    """A count with comma thousands grouping, such as ``82,345``."""
    return F.format_number(_col(n), 0)


def whole_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded down."""
    return whole_units(later, earlier, 1_000_000)
