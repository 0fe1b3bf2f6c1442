"""Parsing the date and time forms the services send, and splitting instants.

All derived dates and times of day are UTC; jobs pin the session zone to UTC
(:func:`wirelake.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offsets of the zone names accepted in RFC 822 feed dates (no daylight rules).
RFC822_ZONES = {
    "GMT": "+0000",
    "UT": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "PST": "-0800",
    "PDT": "-0700",
}

_RFC822 = (
    r"^[A-Za-z]{3}, (\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}:\d{2}:\d{2}) "
    r"(GMT|UT|Z|EST|EDT|CST|CDT|PST|PDT|[+-]\d{4})$"
)

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _local(text: Column, pattern: str) -> Column:
    """Wall-clock date-time (TIMESTAMP_NTZ) of ``text`` in ``pattern``; invalid text gives null.

    Parsed in the session zone and read back in it, which is exact for the UTC zone the
    jobs pin.
    """
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def parse_rfc822(text: Column) -> Column:
    """Instant of an RFC 822 date ``Www, D Mon YYYY HH:mm:ss ZONE``; other text gives null.

    The weekday must be there but need not be right; zone names map to fixed offsets.
    """
    zone = F.regexp_extract(text, _RFC822, 5)
    zone_map = F.create_map(*[x for k, v in RFC822_ZONES.items() for x in (F.lit(k), F.lit(v))])
    offset = F.coalesce(F.try_element_at(zone_map, zone), zone)
    normal = F.concat_ws(
        " ",
        F.regexp_extract(text, _RFC822, 1),
        F.regexp_extract(text, _RFC822, 2),
        F.regexp_extract(text, _RFC822, 3),
        F.regexp_extract(text, _RFC822, 4),
        offset,
    )
    return F.when(text.rlike(_RFC822), F.try_to_timestamp(normal, F.lit("d MMM yyyy HH:mm:ss Z")))


def parse_iso_instant(text: Column) -> Column:
    """Instant of ISO-8601 text with ``Z`` or an offset; unparsable text gives null."""
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$"),
        F.try_to_timestamp(text),
    )


def epoch_seconds_ntz(seconds: Column) -> Column:
    """UTC wall-clock date-time (TIMESTAMP_NTZ) of epoch seconds."""
    return F.timestamp_add("SECOND", seconds.cast("bigint"), F.expr(_EPOCH_NTZ))


def loose_instant_ntz(text: Column) -> Column:
    """UTC date-time of text that is either ISO (fraction and ``Z`` dropped) or epoch seconds."""
    iso = F.regexp_replace(text, r"(\.\d+)?Z$", "")
    return (
        F.when(text.rlike(r"^\d+$"), epoch_seconds_ntz(text.try_cast("bigint")))
        .otherwise(_local(iso, "yyyy-MM-dd'T'HH:mm:ss"))
    )


def compact_local(text: Column) -> Column:
    """Local date-time of ``yyyyMMdd'T'HHmmss`` text; other text gives null."""
    return F.when(
        text.rlike(r"^\d{8}T\d{6}$"), _local(text, "yyyyMMdd'T'HHmmss")
    )


def date_or_datetime_local(text: Column) -> Column:
    """Local date-time of ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` text."""
    return (
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), _local(text, "yyyy-MM-dd"))
        .when(
            text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
            _local(text, "yyyy-MM-dd HH:mm:ss"),
        )
    )


def iso_date(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; other text gives null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant or UTC wall-clock date-time."""
    return F.to_date(ts)


def utc_time(ts: Column) -> Column:
    """UTC time of day ``HH:mm:ss`` of an instant or UTC wall-clock date-time."""
    return F.date_format(ts, "HH:mm:ss")


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss+00:00`` in UTC, with the fraction only when it is non-zero."""
    micros = F.unix_micros(ts) % 1_000_000
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.format_string("%06d", micros)))
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
            F.coalesce(fraction, F.lit("")),
            F.lit("+00:00"),
        ),
    )
