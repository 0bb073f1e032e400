"""Time expressions. The session clock is UTC (see postline.session.use_utc)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC times with or without fractional seconds, e.g. 2026-10-05T08:53:21.930Z
# or 2026-10-05T08:53:21.930123+00:00.
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
# The minute bucket as the volume dashboard writes it.
MINUTE_BUCKET = "yyyy-MM-dd'T'HH:mm':00.000Z'"


def event_time(created_at: Column) -> Column:
    """created_at read as an ISO-8601 UTC time; anything else gives null."""
    return F.try_to_timestamp(created_at, F.lit(ISO_UTC))


def minute_bucket(ts: Column) -> Column:
    """The UTC minute of a timestamp written yyyy-MM-ddTHH:mm:00.000Z."""
    return F.date_format(ts, MINUTE_BUCKET)


def trailing_window(ts: Column, as_of: Column, seconds: int) -> Column:
    """ts strictly after as_of minus the window, with no upper bound."""
    return ts > as_of - F.make_dt_interval(secs=F.lit(seconds))


def lag_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from earlier to later, fractions kept, possibly negative.

    Computed from whole microseconds, so the difference itself is exact.
    """
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
