"""Rule evaluation: every rule of a stage is checked and the messages are kept in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def failed_messages(rules: Sequence[tuple[Column, str]]) -> Column:
    """ARRAY<STRING> of the messages whose rule is false or unknown, in rule order."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(msg)) for ok, msg in rules]))


def joined(messages: Column, sep: str = "|") -> Column:
    """Messages joined by ``sep``; null when there are none."""
    return F.when(F.size(messages) > 0, F.array_join(messages, sep))


def passes(messages: Column) -> Column:
    return F.size(messages) == 0
