"""Scalar column helpers. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of instants and days inside surrogate keys.
INSTANT_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DAY_KEY_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(*parts: Column | str) -> Column:
    """Lower-hex MD5 of the parts as text joined by '|'; null when any part is null."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(_col(part).cast("string"))
    return F.md5(F.concat(*pieces))


def instant_text(c: Column | str) -> Column:
    """An instant as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in the session zone (UTC)."""
    return F.date_format(_col(c), INSTANT_KEY_FORMAT)


def day_text(c: Column | str) -> Column:
    return F.date_format(_col(c), DAY_KEY_FORMAT)


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset or 'Z' read as an instant; unparseable text is null."""
    return F.try_to_timestamp(_col(c))


def parse_plain_number(c: Column | str) -> Column:
    """A plain decimal number (optional sign) as DOUBLE; '-', separators or other text give null."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.cast("double"))


def calendar_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (31 Jan to 1 Feb is one month)."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))
