"""Event-time expressions. All use epoch seconds, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, timestamp_seconds, when

HOUR_SECONDS = 3600


def parse_epoch_seconds(timestamp: Column) -> Column:
    """Parse a string of exactly ten ASCII digits as epoch seconds; return null otherwise."""
    return when(timestamp.rlike(r"^[0-9]{10}\z"), timestamp.try_cast("long"))


def truncate_to_hour(epoch_seconds: Column) -> Column:
    """Truncate ``epoch_seconds`` to a timestamp at the start of its UTC hour."""
    return timestamp_seconds(floor(epoch_seconds / HOUR_SECONDS) * HOUR_SECONDS)
