"""Parsing the raw click fields into typed values, entirely with built-in expressions.

A page path ``evt_lbl`` is ``a-b-c``: level 1 is an integer page category,
levels 2 and 3 are kept as text.  A click time ``occ_tim`` is zoneless wall-clock
text ``yyyy-MM-dd HH:mm:ss``.  All checks are strict and return NULL instead
of raising, so one malformed row never aborts a job.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its value, by the Unicode rule."""
    chars, values = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            chars.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(chars), "".join(values)


UNICODE_DIGITS, UNICODE_DIGIT_VALUES = _decimal_digits()

PATH_SEPARATOR = "-"
TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TRIM = r"(?U)^\s+|\s+$"
_FIXED_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2}):?(\d{2})?$")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path_parts(path: Column | str) -> Column:
    """All dash-separated parts of a page path (NULL for a NULL path)."""
    return F.split(_c(path), PATH_SEPARATOR, -1)


def path_level(path: Column | str, level: int) -> Column:
    """Level ``level`` (1-based) of a page path verbatim; NULL when the path has
    fewer levels.  Found by position, without splitting the whole path."""
    p = _c(path)
    has = p.rlike("^" + "[^-]*-" * (level - 1))
    return F.when(has, F.substring_index(F.substring_index(p, PATH_SEPARATOR, level), PATH_SEPARATOR, -1))


def has_levels(path: Column | str, levels: int = 3) -> Column:
    """True when the path has at least ``levels`` dash-separated parts."""
    return _c(path).rlike("^" + "[^-]*-" * (levels - 1))


def category_value(part: Column | str) -> Column:
    """Integer value of a level-1 part, or NULL unless it is only decimal digits.

    Surrounding white space is ignored, leading zeros and any Unicode decimal
    digits are allowed (``' 012'`` and full-width ``'１２'`` are both 12).  Plain
    ASCII digits, the common case, skip the trimming and translation.
    """
    p = _c(part)
    stripped = F.regexp_replace(p, _TRIM, "")
    ascii_digits = F.translate(stripped, UNICODE_DIGITS, UNICODE_DIGIT_VALUES)
    slow = F.when(ascii_digits.rlike("^[0-9]+$"), ascii_digits.try_cast("bigint"))
    return F.when(p.rlike("^[0-9]{1,18}$"), p.cast("bigint")).otherwise(slow)


def path_category(path: Column | str) -> Column:
    """Integer page category of a path with at least three levels, else NULL."""
    p = _c(path)
    return F.when(has_levels(p, 3), category_value(F.substring_index(p, PATH_SEPARATOR, 1)))


def wall_clock(text: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of exact ``yyyy-MM-dd HH:mm:ss`` text, else NULL.

    The date must exist (no 30 February, no month 0, no year 0) and nothing may stand
    before or after the text.  The pattern fixes the form, and the cast checks the fields.
    """
    t = _c(text)
    return F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz"))


def zone_offset_seconds(zone: str) -> int | None:
    """Offset in seconds of a fixed zone such as '+08:00' or 'UTC+8'; None for named zones."""
    if zone.upper() in ("UTC", "GMT", "Z"):
        return 0
    m = _FIXED_OFFSET.match(zone.strip())
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60)


def _seconds_since_1970(ntz: Column) -> Column:
    return (
        F.unix_date(F.to_date(ntz)).cast("bigint") * 86400
        + F.hour(ntz) * 3600
        + F.minute(ntz) * 60
        + F.second(ntz)
    )


def epoch_seconds(ntz: Column | str, zone: str = "+08:00") -> Column:
    """Whole seconds since 1970-01-01 UTC of a wall-clock time read in ``zone``.

    A fixed offset is plain arithmetic; a named zone goes through
    ``convert_timezone`` and its rules.  The session time zone plays no part.
    """
    t = _c(ntz)
    offset = zone_offset_seconds(zone)
    if offset is not None:
        return _seconds_since_1970(t) - F.lit(offset)
    return _seconds_since_1970(F.convert_timezone(F.lit(zone), F.lit("UTC"), t))
