"""Text normalisation expressions shared by both import profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.schemas import LENIENT_NA_MARKERS

# Whole-value match of ASCII digits; \z (not $) so that a trailing newline fails.
_ALL_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Strict normalisation: trim spaces, upper-case, then '' and 'NULL' become null."""
    return F.nullif(F.nullif(F.upper(F.trim(_col(c))), F.lit("")), F.lit("NULL"))


def lenient_clean(c) -> Column:
    """Lenient reading: null or an exact missing marker becomes ''; nothing is trimmed."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*LENIENT_NA_MARKERS), F.lit("")).otherwise(c)


def blank_to_null(c) -> Column:
    """Null when the value holds only spaces or nothing; other values keep their spaces."""
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def is_digits(c) -> Column:
    """True when the value is non-null and made only of ASCII digits."""
    return F.coalesce(_col(c).rlike(_ALL_DIGITS), F.lit(False))


def as_long(c) -> Column:
    """``try_cast`` to BIGINT, so overflow or bad text is a lookup miss, not a failure."""
    return _col(c).try_cast("bigint")


def key_digits(c) -> Column:
    """Keep only the ASCII digits of a key and read them as BIGINT ('E1' -> 1, '1.0' -> 10)."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("bigint")


def clip(c, n: int) -> Column:
    """Text form of a value cut to its first ``n`` characters."""
    return F.substring(_col(c).cast("string"), 1, n)


def packed(columns: Sequence[str]) -> Column:
    """The texts of several columns as one value, which takes half their room in a shuffle."""
    return F.to_json(F.array(*columns))


def unpacked(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """``df`` with the texts that ``packed`` put into ``column`` as columns of their own again."""
    texts = df.withColumn(column, F.from_json(column, "array<string>"))
    return texts.select("*", *[F.get(column, F.lit(i)).alias(name) for i, name in enumerate(names)]).drop(column)


def fold_text(c) -> Column:
    """Upper-case, strip common Latin accents and collapse runs of spaces."""
    folded = F.translate(
        F.upper(_col(c)),
        "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ",
        "AAAAAEEEEIIIIOOOOOUUUUCN")
    return F.trim(F.regexp_replace(F.regexp_replace(folded, r"[^A-Z0-9 ]", " "), " +", " "))
