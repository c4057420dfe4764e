"""UTC date arithmetic independent of the session time zone. Arguments are column names or SQL function calls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds for years 1 to 9999. Timestamps in a dump can be any 64-bit integer.
_VALID_EPOCH_RANGE = "BETWEEN -62135596800 AND 253402300799"


def period_start(seconds: str, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `period_seconds`. Return null on 64-bit overflow."""
    return F.expr(f"try_subtract({seconds}, pmod({seconds}, {period_seconds}))")


def utc_day(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return F.expr(
        f"IF({seconds} {_VALID_EPOCH_RANGE}, date_from_unix_date(int(floor({seconds} / {DAY}))), NULL)"
    )


def format_utc(seconds: str) -> Column:
    """Format epoch seconds as a UTC string like `2024-03-04 17:05:09`, or null if out of range."""
    formatted = (
        f"string(timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"
    )
    return F.expr(f"IF({seconds} {_VALID_EPOCH_RANGE}, {formatted}, NULL)")


def as_timestamp(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return F.expr(
        f"IF({seconds} {_VALID_EPOCH_RANGE}, timestamp_seconds({seconds}), NULL)"
    )


def epoch_seconds(timestamp: str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.expr(f"unix_micros({timestamp}) / {MICROS_PER_SECOND}")
