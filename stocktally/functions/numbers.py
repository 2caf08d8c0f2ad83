"""Number parsing of counted quantities and unit costs.

Values are cut as text before any cast, because casting to a narrower decimal
rounds (1.2349 -> 1.235) while both imports truncate.  Each import checks and cuts a text
with one pattern, as these expressions run several times on every count line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_decimal(c, scale: int) -> Column:
    """Strict parse: keep ASCII digits, '.' and '-', put '0' in front, take the leading
    number with at most ``scale`` (1 or more) decimals.  Null, negative and digit-free input give 0;
    numbers too large for DECIMAL(38, scale) give null.
    """
    kept = F.concat(F.lit("0"), F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^0-9.-]", ""))
    return F.regexp_extract(kept, r"^[0-9]+(?:[.][0-9]{1,%d})?" % scale, 0).try_cast(T.DecimalType(38, scale))


def lenient_decimal(c, scale: int, precision: int = 14) -> Column:
    """Lenient parse: a decimal comma or point, optional sign, surrounding spaces ignored.
    Anything else is null; decimals after the first ``scale`` (1 or more) are truncated; values that
    do not fit DECIMAL(precision, scale) are null.
    """
    text = F.trim(F.translate(_col(c), ",", "."))
    cut = F.regexp_extract(text, r"\A(?=[+-]?[0-9]*[.]?[0-9]+\z)[+-]?[0-9]*(?:[.][0-9]{1,%d})?" % scale, 0)
    return cut.try_cast(T.DecimalType(precision, scale))


def truncate_decimal(c, scale: int, precision: int = 38) -> Column:
    """Cut a decimal to ``scale`` places without rounding."""
    text = _col(c).cast("string")
    cut = F.regexp_extract(text, r"^-?[0-9]+(?:[.][0-9]{0,%d})?" % scale, 0)
    return F.nullif(cut, F.lit("")).try_cast(T.DecimalType(precision, scale))


def first_positive(*cols) -> Column:
    """The first value that is > 0, else null (null and negative values are skipped)."""
    return F.coalesce(*[F.when(_col(c) > 0, _col(c)) for c in cols])
