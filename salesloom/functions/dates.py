"""Sale-time encodings: parsing and formatting without time-zone shifts.

All parsers return ``timestamp_ntz`` and give null, never an error, on
input they do not recognise.  They build the instant from its calendar
parts, so the session time zone never enters the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# French month abbreviations used by the staging table, January to December.
FRENCH_MONTHS = ["janv", "févr", "mars", "avr", "mai", "juin",
                 "juil", "août", "sept", "oct", "nov", "déc"]

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_FRENCH_RE = r"^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$"
_ISO_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_WIRE_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def _month_lookup(token: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), token).cast("int")


def parse_french_sale_date(col: Column | str) -> Column:
    """Parse staging text such as ``mai 16 2023 11:54AM`` or ``août  6 2023  1:05PM``.

    Runs of spaces are collapsed, the month token must be one of
    :data:`FRENCH_MONTHS` exactly (case-sensitive), and the 12-hour clock
    with AM/PM becomes a 24-hour time.
    """
    text = F.trim(F.regexp_replace(F.col(col) if isinstance(col, str) else col, " +", " "))
    ok = text.rlike(_FRENCH_RE)
    month = _month_lookup(F.regexp_extract(text, _FRENCH_RE, 1))
    day = _part(text, _FRENCH_RE, 2)
    year = _part(text, _FRENCH_RE, 3)
    hour12 = _part(text, _FRENCH_RE, 4)
    minute = _part(text, _FRENCH_RE, 5)
    pm = F.regexp_extract(text, _FRENCH_RE, 6) == "PM"
    hour = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    valid = ok & (month > 0) & hour12.between(1, 12)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def parse_iso_sale_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_ISO_RE), F.try_make_timestamp_ntz(
        _part(text, _ISO_RE, 1), _part(text, _ISO_RE, 2), _part(text, _ISO_RE, 3),
        _part(text, _ISO_RE, 4), _part(text, _ISO_RE, 5), _part(text, _ISO_RE, 6)))


def parse_epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds (number or digit text), read as UTC wall time."""
    ms = (F.col(col) if isinstance(col, str) else col).try_cast("bigint")
    return F.when(ms.isNotNull(), F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ)))


def parse_wire_sale_date(col: Column | str) -> Column:
    """Parse the order topic's ``MM/dd/yyyy HH:mm`` (24-hour clock)."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_WIRE_RE), F.try_make_timestamp_ntz(
        _part(text, _WIRE_RE, 3), _part(text, _WIRE_RE, 1), _part(text, _WIRE_RE, 2),
        _part(text, _WIRE_RE, 4), _part(text, _WIRE_RE, 5), F.lit(0)))


def parse_iso_timestamp(col: Column | str) -> Column:
    """Lenient ISO date or date-time text (``yyyy-MM-dd[THH:mm:ss]``) to timestamp_ntz."""
    text = F.col(col) if isinstance(col, str) else col
    return text.try_cast("timestamp_ntz")


def to_epoch_millis(col: Column | str) -> Column:
    """Milliseconds since 1970-01-01 of a timestamp_ntz read as UTC."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), ts)


def format_year_month(col: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def format_wire_sale_date(col: Column | str) -> Column:
    """``MM/dd/yyyy HH:mm`` on a 24-hour clock."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.when(ts.isNotNull(), F.format_string(
        "%02d/%02d/%04d %02d:%02d", F.month(ts), F.dayofmonth(ts), F.year(ts),
        F.hour(ts), F.minute(ts)))


def format_french_sale_date(col: Column | str) -> Column:
    """Staging text: ``mai 16 2023 11:54AM``, day and hour space-padded to two."""
    ts = F.col(col) if isinstance(col, str) else col
    hour = F.hour(ts)
    hour12 = F.when(hour % 12 == 0, 12).otherwise(hour % 12)
    token = F.element_at(F.array(*[F.lit(m) for m in FRENCH_MONTHS]), F.month(ts))
    return F.when(ts.isNotNull(), F.format_string(
        "%s %2d %d %2d:%02d%s", token, F.dayofmonth(ts), F.year(ts), hour12, F.minute(ts),
        F.when(hour < 12, "AM").otherwise("PM")))


def format_iso_sale_date(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.when(ts.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
        F.hour(ts), F.minute(ts), F.second(ts)))


def month_bounds(year: int, month: int) -> tuple[Column, Column]:
    """Half-open ``[start, next start)`` of a calendar month as timestamp_ntz literals."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    start = F.expr(f"TIMESTAMP_NTZ'{year:04d}-{month:02d}-01 00:00:00'")
    end = F.expr(f"TIMESTAMP_NTZ'{ny:04d}-{nm:02d}-01 00:00:00'")
    return start, end


def in_month(col: Column | str, year: int, month: int) -> Column:
    """True when the timestamp falls in the calendar month; null stays out."""
    ts = F.col(col) if isinstance(col, str) else col
    start, end = month_bounds(year, month)
    return (ts >= start) & (ts < end)


def wall_clock_instant(col: Column | str) -> Column:
    """A zoned timestamp at the same epoch offset as a timestamp_ntz read as UTC.

    Event-time operators (watermarks, streaming windows) need a zoned
    timestamp; this keeps hour boundaries on whole wall-clock hours
    whatever the session time zone.
    """
    ts = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts))


def wall_clock_ntz(col: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(EPOCH_NTZ))
