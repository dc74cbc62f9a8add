"""Parsers for the date and time texts of the providers.

All results are ``timestamp_ntz`` holding UTC wall time; the session time zone must
be UTC (see ``jobstar.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Tue Mar 05 08:09:10 UTC 2024' once the weekday is dropped.
CTIME_PATTERN = "MMM d HH:mm:ss z yyyy"
# RFC 822 dates once the weekday is dropped: numeric offsets or 'Z', then zone names.
FEED_PATTERNS = ["d MMM yyyy HH:mm:ss XX", "d MMM yyyy HH:mm:ss z"]


def _to_utc_wall(ts: Column) -> Column:
    return ts.cast("timestamp_ntz")


def ctime_timestamp(text: Column) -> Column:
    """Parse C ``ctime``-style texts with a zone name; the weekday is ignored."""
    body = F.regexp_replace(F.trim(text), "^[A-Za-z]+\\s+", "")
    return _to_utc_wall(F.try_to_timestamp(body, F.lit(CTIME_PATTERN)))


def feed_timestamp(text: Column) -> Column:
    """Parse RFC 822 feed dates to UTC wall time, whole seconds; the weekday is ignored."""
    body = F.regexp_replace(F.trim(text), "^[A-Za-z]+,\\s*", "")
    return _to_utc_wall(F.coalesce(*[F.try_to_timestamp(body, F.lit(p)) for p in FEED_PATTERNS]))


def iso_wall_timestamp(text: Column) -> Column:
    """Read an ISO date-time as wall time, dropping any zone suffix, fraction kept."""
    body = F.regexp_replace(F.trim(text), "(Z|[+-][0-9]{2}:?[0-9]{2})$", "")
    return body.try_cast("timestamp_ntz")


def date_to_timestamp(day: Column) -> Column:
    """A date at 00:00:00."""
    return day.cast("timestamp_ntz")
