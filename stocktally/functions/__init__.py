"""Column expressions: normalisation, parsing and rule evaluation."""

from stocktally.functions.dates import lenient_date, strict_date, utc_day
from stocktally.functions.numbers import first_positive, lenient_decimal, strict_decimal, truncate_decimal
from stocktally.functions.rules import failed_messages, joined, passes
from stocktally.functions.text import (as_long, blank_to_null, clip, fold_text, is_digits, key_digits,
                                       lenient_clean, norm)

__all__ = [
    "as_long", "blank_to_null", "clip", "failed_messages", "first_positive", "fold_text", "is_digits",
    "joined", "key_digits", "lenient_clean", "lenient_date", "lenient_decimal", "norm", "passes",
    "strict_date", "strict_decimal", "truncate_decimal", "utc_day",
]
