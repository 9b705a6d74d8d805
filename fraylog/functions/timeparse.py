"""Parsing of the parser's start/end time text.

Accepted forms: ``yyyy-MM-dd HH:mm:ss +HH:mm`` (or ``-``), the same with a
two-digit ``+HH`` offset, and ``yyyy-MM-ddTHH:mm:ss+HH:mm``.  The written date
is the local calendar date as written; the instant is the local time minus the
offset.  Anything else (``n/a``, NULL, other layouts) gives NULL for both,
never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted layouts, each matched against the whole text.
SPACED_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{2}(:\d{2})?$"
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
# Length of 'yyyy-MM-ddTHH:mm:ss+HH', the ISO text of an hour-only offset.
_SHORT_ISO_LENGTH = 22


def normalised_start(text: Column) -> Column:
    """ISO-8601 text with a full ``+HH:mm`` offset, or NULL when the form is not accepted."""
    ok = text.rlike(SPACED_FORM) | text.rlike(ISO_FORM)
    iso = F.regexp_replace(F.regexp_replace(text, r" ([+-])", "$1"), " ", "T")
    iso = F.when(F.length(iso) == _SHORT_ISO_LENGTH, F.concat(iso, F.lit(":00"))).otherwise(iso)
    return F.when(ok, iso)


def instant_of(iso: Column) -> Column:
    """Instant of a normalised start text (NULL for NULL or impossible dates/offsets)."""
    return F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def date_of(iso: Column, instant: Column) -> Column:
    """Written calendar date of a normalised start text, NULL whenever the instant is."""
    return F.when(instant.isNotNull(), F.try_to_date(F.substring(iso, 1, 10), "yyyy-MM-dd"))


def start_instant(text: Column) -> Column:
    """Timestamp (instant) the text denotes, or NULL."""
    return instant_of(normalised_start(text))


def start_date(text: Column) -> Column:
    """Calendar date as written (not moved by the offset), or NULL.

    NULL whenever the instant is NULL, so date and instant are both present or
    both absent.
    """
    iso = normalised_start(text)
    return date_of(iso, instant_of(iso))


def duration_minutes(duration_ms: Column) -> Column:
    """Milliseconds to minutes, unrounded (0 stays 0.0, NULL stays NULL)."""
    return duration_ms / F.lit(60000.0)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
