"""Date and time parsing that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_MINUTE = r"^[0-9]{12}\z"
_COMPACT_MINUTE_ANYWHERE = r"([0-9]{12})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text that names a real calendar day, as a date; null otherwise."""
    s = _col(c)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def _digits(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).cast("int")


def parse_compact_minute(c: Column | str) -> Column:
    """Exactly twelve ASCII digits ``yyyyMMddHHmm`` forming a real minute, as a zone-less
    timestamp; null otherwise (null, empty, padded, 10 digits, month 13, minute 60, dashed)."""
    s = _col(c)
    return F.when(
        s.rlike(_COMPACT_MINUTE),
        F.try_make_timestamp_ntz(
            _digits(s, 1, 4), _digits(s, 5, 2), _digits(s, 7, 2),
            _digits(s, 9, 2), _digits(s, 11, 2), F.lit(0),
        ),
    )


def compact_minute_failure(c: Column | str) -> Column:
    """Why :func:`parse_compact_minute` gives null: ``null``, ``empty``, ``pattern`` or
    ``calendar``; null when the text parses."""
    s = _col(c)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s == "", F.lit("empty"))
        .when(~s.rlike(_COMPACT_MINUTE), F.lit("pattern"))
        .when(parse_compact_minute(s).isNull(), F.lit("calendar"))
    )


def ntz_epoch_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC wall-clock time."""
    t = _col(c)
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-less timestamp."""
    day, micros = utc_date(ts), F.pmod(F.unix_micros(_col(ts)), F.lit(86_400_000_000))
    minutes = F.floor(micros / F.lit(60_000_000)).cast("int")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.floor(minutes / 60).cast("int"),
        minutes % 60, ((micros % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(16,6)"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def iso_utc_text(ts: Column | str) -> Column:
    """An instant as ISO-8601 UTC: ``yyyy-MM-ddTHH:mm:ss``, ``.ffffff`` only when the
    microseconds are not zero, then ``+00:00``."""
    t = _col(ts)
    micros = F.unix_micros(t)
    frac = F.pmod(micros, F.lit(1_000_000))
    seconds = F.floor(micros / F.lit(1_000_000))
    # Render the wall clock of the instant in UTC from epoch seconds (no session zone involved).
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    sod = F.pmod(seconds, F.lit(86_400))
    clock = F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"),
    )
    return F.when(t.isNotNull(), F.concat(
        clock,
        F.when(frac != 0, F.format_string(".%06d", frac.cast("int"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    ))
