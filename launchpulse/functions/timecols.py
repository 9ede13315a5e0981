"""Time columns that do not depend on the session time zone.

``from_utc_timestamp`` shifts an instant to the wall clock of a zone and
``unix_seconds`` reads it back as a number, so local dates and hours come out
the same whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_OFFSET_RE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _wall_seconds(ts: Column, tz: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.date_from_unix_date(F.floor(_wall_seconds(ts, tz) / 86400).cast("int"))


def local_hour(ts: Column, tz: str) -> Column:
    """Hour of the day (0-23) of an instant in zone ``tz``."""
    return F.floor(F.pmod(_wall_seconds(ts, tz), F.lit(86400)) / 3600).cast("int")


def is_after_local_midnight(ts: Column, now: Column, tz: str) -> Column:
    """Whether ``ts`` lies strictly after the midnight that began the local day of ``now``."""
    midnight = F.floor(_wall_seconds(now, tz) / 86400) * 86_400_000_000
    return F.unix_micros(F.from_utc_timestamp(ts, tz)) > midnight


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an explicit offset or ``Z`` as an instant; NULL otherwise."""
    return F.when(text.rlike(_OFFSET_RE), text.try_cast("timestamp"))


def local_day_start(as_of: datetime, tz: str, days_back: int = 0) -> datetime:
    """Instant of local midnight ``days_back`` calendar days before ``as_of``'s local day.

    Midnight is taken on local calendar days, so across a daylight-saving change
    two consecutive cutoffs are 23 or 25 hours apart.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    zone = ZoneInfo(tz)
    day = as_of.astimezone(zone).date() - timedelta(days=days_back)
    return datetime.combine(day, time(0, 0), tzinfo=zone).astimezone(timezone.utc)
