"""Reading feed times and working with hours.

Feeds send event times as ISO-8601 text in several shapes: with a ``Z`` or a
numeric offset, with no zone at all, with a millisecond fraction, with a space
in place of the ``T``, padded, blank or plain junk. :func:`read_feed_time`
turns all readable shapes into a UTC instant and everything else into NULL,
never raising an error, so one bad record cannot fail a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a feed time after trimming outer spaces: date, 'T' or a
# space, hh:mm:ss, an optional fraction, then 'Z', a +hh:mm / -hh:mm offset or
# nothing (which means UTC).
FEED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

SECONDS_PER_HOUR = 3600.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_feed_time(c: Column | str) -> Column:
    """Feed time text as a ``TIMESTAMP``; NULL when blank, null or unreadable.

    The text is trimmed and checked against :data:`FEED_TIME_PATTERN`; a
    matching value is rewritten to the canonical ``yyyy-MM-ddTHH:mm:ss[.f]±zone``
    form (fraction cut to microseconds, 'Z' added when no zone is given) and
    cast with ``try_cast``, so impossible dates such as month 13 also give NULL.
    """
    t = F.trim(_col(c))
    canonical = F.concat(
        F.regexp_replace(F.regexp_replace(t, " ", "T"), r"(\.\d{6})\d+", "$1"),
        F.when(t.rlike(ZONE_SUFFIX_PATTERN), F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(t.rlike(FEED_TIME_PATTERN), canonical).try_cast("timestamp")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"\S")


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in fractional hours; both are instants."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / (SECONDS_PER_HOUR * 1e6)


def minutes_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 60e6


def local_date(ts: Column | str, tz: str = "America/New_York") -> Column:
    """Calendar date of an instant on the clock of ``tz`` (daylight saving applied)."""
    return F.to_date(F.from_utc_timestamp(_col(ts), tz))


def instant_literal(value: str) -> Column:
    """A fixed clock such as ``'2026-07-02T00:00:00Z'`` as a ``TIMESTAMP`` literal."""
    return read_feed_time(F.lit(value))
