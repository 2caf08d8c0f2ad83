"""Join helpers: guarded lookups and size-checked small sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Domain tables (companies, locations and their pairs) are broadcast only below this size.
SMALL_TABLE_ROWS = 100_000
_PAIR_BUCKETS = 64


def _is_small(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS, source: DataFrame | None = None) -> DataFrame:
    """Broadcast hint for a side whose row count is verified to be at most ``max_rows``;
    larger sides are returned unhinted so the planner (and AQE) choose a shuffle join.
    ``source`` is counted instead if given: a table that ``df`` was derived from without growing."""
    return F.broadcast(df) if _is_small(df if source is None else source, max_rows) else df


def lookup_side(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS, source: DataFrame | None = None) -> DataFrame:
    """A table with one row per key that many more rows are looked up in: broadcast like ``checked_broadcast``
    if it is small, else hashed part by part, so that the many rows are shuffled but never sorted or spilled."""
    return F.broadcast(df) if _is_small(df if source is None else source, max_rows) else df.hint("shuffle_hash")


def with_each(df: DataFrame, domain: DataFrame) -> DataFrame:
    """Every row of ``df`` with every row of ``domain``, which is meant to be the smaller one.

    Both sides meet on a bucket number: the domain's rows are dealt over the buckets, and the rows
    of ``df`` go to each bucket.  A domain within the broadcast bound travels to ``df``; a larger one
    is joined by bucket, so the pairs are made in many tasks either way."""
    dealt = domain.withColumn("_bucket", F.pmod(F.xxhash64(*domain.columns), F.lit(_PAIR_BUCKETS)).cast("int"))
    spread = df.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(_PAIR_BUCKETS - 1))))
    return spread.join(checked_broadcast(dealt), "_bucket").drop("_bucket")


def guarded_left_join(df: DataFrame, dim: DataFrame, left_keys: Sequence[Column],
                      right_keys: Sequence[str], salt: Column,
                      active: Column | None = None) -> DataFrame:
    """Left join on ``left_keys = right_keys`` for rows where ``active`` holds.

    Rows that are not active (or whose keys are null) never match; instead of all
    landing in the single partition that null keys hash to, they carry a salted
    dummy key derived from ``salt`` (a deterministic per-row value such as
    ``line_uid``) so that they spread evenly over the shuffle.
    """
    keys = [f"_jk{i}" for i in range(len(left_keys))]
    probe = df.withColumns(dict(zip(keys, left_keys)))
    live = F.lit(True) if active is None else F.coalesce(active, F.lit(False))
    for k in keys:
        live = live & F.col(k).isNotNull()
    # a salt of live rows equals the other side's; those of the others are never negative
    probe = probe.withColumn("_jsalt", F.when(live, F.lit(-1).cast("bigint"))
                             .otherwise(F.shiftrightunsigned(F.xxhash64(salt), 1)))
    build = dim.withColumnsRenamed(dict(zip(right_keys, keys))).withColumn("_jsalt", F.lit(-1).cast("bigint"))
    return probe.join(build, ["_jsalt", *keys], "left").drop("_jsalt", *keys)
