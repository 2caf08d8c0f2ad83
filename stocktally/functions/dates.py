"""Count-date parsing for both import profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _real_iso_day(text: Column) -> Column:
    return F.regexp_extract(text, _ISO_DAY, 0).try_cast("date")


def strict_date(c) -> Column:
    """Keep ASCII digits and '-', cut to 10 characters, accept only a real yyyy-MM-dd day
    with year at least 1 ('2024-01-31 10:00:00' -> 2024-01-31; '2024/01/31' -> null)."""
    kept = F.substring(F.regexp_replace(_col(c), "[^0-9-]", ""), 1, 10)
    return _real_iso_day(kept)


def lenient_date(c) -> Column:
    """Exactly ten characters, '/' read as '-', then a real yyyy-MM-dd day."""
    return _real_iso_day(F.translate(_col(c), "/", "-"))


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
