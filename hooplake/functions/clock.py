"""Date and ingestion timestamp expressions, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAGUE_OFFICE_ZONE = "America/Edmonton"


def utc_to_local(utc_time: Column | str, time_zone: str = LEAGUE_OFFICE_ZONE) -> Column:
    """Convert a timezone-naive UTC timestamp to local time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def ingestion_timestamp(
    load_time: datetime | None = None, time_zone: str = "UTC"
) -> Column:
    """Return a constant timestamp for a whole load: `load_time` (UTC if naive), or the current time.

    These timestamps order the versions of a stat line. Keep them in UTC for that purpose, because
    local time moves backwards when daylight saving ends.
    """
    timestamp = load_time or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return utc_to_local(F.lit(timestamp.isoformat()).cast("timestamp_ntz"), time_zone)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first ten characters as yyyy-MM-dd, returning null if they are not a valid date."""
    return F.regexp_substr(text, F.lit("^[0-9]{4}-[0-9]{2}-[0-9]{2}")).try_cast("date")
