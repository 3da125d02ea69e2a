"""Time expressions.

Every expression here gives the same answer whatever the session time zone:
instants are handled as microseconds since the epoch and rendered through a
UTC wall-clock value of type ``timestamp_ntz``, which formats without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A usable creation time: ISO-8601 date and time, an optional 1-6 digit
# fraction, then ``Z`` or a ``+HH:MM``/``-HH:MM`` offset, and nothing else.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

# The legacy form ``Mon Mar 02 12:30:00 +0000 2026`` (English names, UTC).
LEGACY_CREATED_AT_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"
)
LEGACY_CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(c) -> Column:
    """Creation text to an instant; null unless the text is usable.

    The offset is honoured, calendar fields must be valid (no roll-over) and
    the fraction is kept to the microsecond.
    """
    c = _col(c)
    return F.when(c.rlike(CREATED_AT_PATTERN), F.try_to_timestamp(c, F.lit(CREATED_AT_FORMAT)))


def parse_legacy_created_at(c) -> Column:
    """Instant of a legacy ``Www Mmm dd HH:mm:ss +0000 yyyy`` text, else null.

    The day name is checked for spelling, not against the date.
    """
    c = _col(c)
    return F.when(
        c.rlike(LEGACY_CREATED_AT_PATTERN),
        F.try_to_timestamp(F.substring(c, 5, 1000), F.lit(LEGACY_CREATED_AT_FORMAT)),
    )


def created_at_form(c) -> Column:
    """Classify a creation text: null, offset, fraction, utc, legacy or invalid."""
    c = _col(c)
    usable = parse_created_at(c).isNotNull()
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(usable & ~c.endswith("Z"), F.lit("offset"))
        .when(usable & c.contains("."), F.lit("fraction"))
        .when(usable, F.lit("utc"))
        .when(parse_legacy_created_at(c).isNotNull(), F.lit("legacy"))
        .otherwise(F.lit("invalid"))
    )


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(_col(ts))


def _floor_to(micros: Column, step: int) -> Column:
    return micros - F.pmod(micros, F.lit(step))


def utc_hour_start(ts) -> Column:
    """The instant cut to its UTC hour."""
    return F.timestamp_micros(_floor_to(epoch_micros(ts), MICROS_PER_HOUR))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    us = epoch_micros(ts)
    return F.date_from_unix_date((_floor_to(us, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_wall_clock(ts) -> Column:
    """The instant as a UTC wall-clock ``timestamp_ntz``, for zone-free formatting."""
    us = epoch_micros(ts)
    day = utc_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.pmod(us, F.lit(MICROS_PER_DAY)), day)


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("long").cast("string"), 2, "0")


def _utc_clock_parts(ts):
    """UTC date text and zero-padded hour, minute and second of an instant.

    Built from epoch arithmetic: formatting even a ``timestamp_ntz`` goes
    through the session zone and shifts wall times a zone skips.
    """
    us = epoch_micros(ts)
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    seconds = ((of_day - F.pmod(of_day, F.lit(MICROS_PER_SECOND))) / F.lit(MICROS_PER_SECOND)).cast("long")
    hour = _two_digits(F.floor(seconds / 3600))
    minute = _two_digits(F.floor(F.pmod(seconds, F.lit(3600)) / 60))
    second = _two_digits(F.pmod(seconds, F.lit(60)))
    return utc_date(ts).cast("string"), hour, minute, second


def hour_label(ts) -> Column:
    """The UTC date and hour as ``yyyy-MM-dd HH``."""
    day, hour, _, _ = _utc_clock_parts(ts)
    return F.concat(day, F.lit(" "), hour)


def utc_seconds_text(ts) -> Column:
    """The instant in UTC as ``yyyy-MM-dd HH:mm:ss`` (fraction dropped)."""
    day, hour, minute, second = _utc_clock_parts(ts)
    return F.concat(day, F.lit(" "), hour, F.lit(":"), minute, F.lit(":"), second)


def iso_utc_text(ts) -> Column:
    """ISO-8601 in UTC: ``yyyy-MM-ddTHH:mm:ss``, a non-zero fraction (3 digits
    for whole milliseconds, else 6), then ``Z``."""
    ts = _col(ts)
    frac = F.pmod(epoch_micros(ts), F.lit(MICROS_PER_SECOND))
    fraction = (
        F.when(frac == 0, F.lit(""))
        .when(F.pmod(frac, F.lit(1000)) == 0, F.concat(F.lit("."), F.lpad((frac / 1000).cast("long").cast("string"), 3, "0")))
        .otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    )
    day, hour, minute, second = _utc_clock_parts(ts)
    return F.concat(day, F.lit("T"), hour, F.lit(":"), minute, F.lit(":"), second, fraction, F.lit("Z"))


def format_created_at(c) -> Column:
    """Re-render a usable creation text as ISO-8601 in UTC; null when unusable.

    A value already in canonical form comes back unchanged.
    """
    return iso_utc_text(parse_created_at(c))


def interval_end(ts, seconds: int) -> Column:
    """The first multiple of ``seconds`` since the epoch strictly after ``ts``.

    This is the clock of the trigger batch that a row arriving at ``ts`` joins:
    the batch holds arrivals in ``[end - seconds, end)``.
    """
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(_floor_to(epoch_micros(ts), step) + F.lit(step))


def lag_seconds(later, earlier) -> Column:
    """``later - earlier`` in (fractional) seconds."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
