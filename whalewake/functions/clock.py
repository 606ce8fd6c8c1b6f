"""UTC timestamps and dates, independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def resolve_utc_time(now: datetime | None = None) -> datetime:
    """Convert ``now`` to UTC, defaulting to the current time."""
    if now is None:
        return datetime.now(UTC)
    if now.tzinfo is None:
        raise ValueError("the clock needs a time zone")
    return now.astimezone(UTC)


def timestamp_literal(now: datetime | None = None) -> Column:
    """Return ``now`` as a timestamp literal, defaulting to the current time."""
    return F.lit(resolve_utc_time(now).isoformat()).cast("timestamp")


def ingest_date() -> Column:
    """Derive ``ingest_date``, the UTC date of a transfer's ``ingested_at``."""
    epoch_days = F.floor(F.unix_seconds("ingested_at") / _SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(epoch_days).alias("ingest_date")
