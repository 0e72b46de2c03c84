"""Strict ISO 8601 edit times: text to epoch milliseconds and back.

Accepted input is exactly ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a
``+hh:mm``/``-hh:mm`` offset.  Date-only and zoneless values, fractions of a
second, ``+hhmm`` offsets, impossible dates (30 February) and trailing text
are all NULL.  Because every accepted value carries its own offset, the
instant never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkrank.functions.util import as_col

# The only accepted shape: seconds precision plus Z or a colon offset.
ISO_SECONDS_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_iso_ms(text) -> Column:
    """Epoch milliseconds of a strict ISO 8601 value, else NULL."""
    c = as_col(text)
    return F.when(
        c.rlike(ISO_SECONDS_REGEX),
        F.unix_millis(F.try_to_timestamp(c, F.lit(ISO_SECONDS_FORMAT))),
    )


def ms_to_timestamp_ntz(ms) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ`` (zone-free)."""
    return F.timestamp_add("MILLISECOND", as_col(ms), F.expr(_EPOCH_NTZ))


def format_iso_utc(ms) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC.

    Milliseconds are dropped (rounded down); the result is the same in every
    session time zone because the arithmetic stays in ``TIMESTAMP_NTZ``.
    """
    wall = F.left(ms_to_timestamp_ntz(ms).cast("string"), F.lit(19))
    return F.concat(F.regexp_replace(wall, " ", "T"), F.lit("Z"))


def utc_day(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(ms_to_timestamp_ntz(ms))


def utc_month(ms) -> Column:
    """UTC calendar month of epoch milliseconds as ``yyyy-MM`` text."""
    return F.left(ms_to_timestamp_ntz(ms).cast("string"), F.lit(7))
