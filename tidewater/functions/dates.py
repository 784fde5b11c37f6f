"""Date and time parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publication-time layouts found in scraped reviews, all in UTC.
PUBLISHED_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "dd.MM.yyyy HH:mm",
    "yyyy-MM-dd",
)


def parse_timestamp_any(c: Column | str, formats=PUBLISHED_FORMATS) -> Column:
    """The first layout that parses the whole text wins; other text gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])


def parse_date_any(c: Column | str, formats=PUBLISHED_FORMATS) -> Column:
    """Calendar date of ``parse_timestamp_any`` (UTC session time zone)."""
    return F.to_date(parse_timestamp_any(c, formats))


_HOUR_MICROS = 3_600_000_000


def utc_hour_start(c: Column | str) -> Column:
    """Start of the whole UTC hour holding a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.floor(F.unix_micros(c) / _HOUR_MICROS) * _HOUR_MICROS)
