"""Sheet ids and gap-free line numbers, computed without funnelling rows into one task.

A global 1..N numbering is a prefix sum over a sort order.  ``sequence`` sorts the
rows once (range partitioning splits even a hot key, because the order ends in a
unique tie-breaker), stamps every row with its partition and position, stores that
once in the checkpoint folder, and then adds per-partition offsets computed from a
table with one row per partition.  No window ever spans the whole data set.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktally.operators.joins import guarded_left_join, lookup_side
from stocktally.session import scratch_path

# Sheets (three keys and a number each, so tens of MB) are sent to the lines up to this many.
MAX_SHEETS_SENT = 500_000
_PART_BITS = 33
_ROW_MASK = (1 << _PART_BITS) - 1


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sequence(df: DataFrame, order: Sequence, out: str = "seq_no", eligible: Column | None = None,
             start: int = 1, label: str = "sequence",
             finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``out`` = start, start+1, ... over the rows where ``eligible`` holds, in ``order``.

    ``order`` should end in a column that is unique per row (for example ``line_uid``),
    so that range partitioning can split large groups of equal keys.  Rows not
    eligible get null.  The sorted rows are written once under the checkpoint folder
    and the returned frame reads them back, which also cuts the lineage.  ``finish``
    changes the columns of sorted rows before they are written, say to unpack them.
    """
    spark = df.sparkSession
    flag = F.coalesce(eligible, F.lit(False)) if eligible is not None else F.lit(True)
    staged = (df.withColumn("_eligible", flag)
              .sort(F.col("_eligible").desc(), *_cols(order))
              .withColumn("_pos", F.monotonically_increasing_id()))
    if finish is not None:
        staged = finish(staged)
    path = scratch_path(spark, label)
    staged.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    part = F.shiftright(F.col("_pos"), _PART_BITS)
    per_part = (stored.groupBy(part.alias("_part"))
                .agg(F.count_if(F.col("_eligible")).alias("_n")))
    # one row per sort partition: a running sum over it is tiny and bounded by the
    # number of shuffle partitions, which also bounds the broadcast below
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = (stored.withColumn("_part", part)
                .join(F.broadcast(offsets.select("_part", "_offset")), "_part", "left")
                .withColumn(out, F.when(
                    F.col("_eligible"),
                    F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(start))))
    return numbered.drop("_eligible", "_pos", "_part", "_offset")


def sheet_groups(facts: DataFrame, keys: Sequence[str] = ("company_id", "location_id", "count_date"),
                 out: str = "lines") -> DataFrame:
    """Rows per (company, location, day): the groups that become count sheets.

    A partial (map-side) aggregate, so a hot group costs one counter per task."""
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def rank_groups(groups: DataFrame, first_id: int | Column = 1, out: str = "sheet_id",
                keys: Sequence[str] = ("company_id", "location_id", "count_date")) -> DataFrame:
    """Consecutive ids from ``first_id`` over distinct groups sorted by ``keys``.

    Computed in two levels so that no window covers every group: groups are counted
    per leading key (companies, a handful of rows), those counts give each leading key
    its offset, and groups are ranked within their leading key.
    """
    lead, rest = keys[0], list(keys[1:])
    distinct = groups.select(*keys).distinct()
    per_lead = distinct.groupBy(lead).agg(F.count(F.lit(1)).alias("_k"))
    lead_offsets = per_lead.withColumn(
        "_lead_offset",
        F.coalesce(F.sum("_k").over(Window.orderBy(lead).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).drop("_k")
    within = distinct.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(lead).orderBy(*rest)))
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return (within.join(lead_offsets, lead)
            .withColumn(out, (first - 1 + F.col("_lead_offset") + F.col("_rank")).cast("bigint"))
            .drop("_rank", "_lead_offset"))


def number_sheets_and_lines(rows: DataFrame, eligible: Column, first_sheet_id: int | Column = 1,
                            group_keys: Sequence[str] = ("company_id", "location_id", "count_date"),
                            line_order: Sequence = (), sheet_out: str = "sheet_id",
                            line_out: str = "seq_no", label: str = "numbering",
                            salt: str = "line_uid",
                            finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Strict numbering: one sheet per group of eligible rows, and line numbers 1..N over
    all eligible rows sorted by the group keys and then ``line_order`` (not restarting
    per sheet).  Ineligible rows get null sheet and line."""
    numbered = sequence(rows, [*group_keys, *line_order], out=line_out, eligible=eligible,
                        label=label, finish=finish)
    groups = numbered.where(F.col(line_out).isNotNull()).select(*group_keys).distinct()
    sheets = rank_groups(groups, first_sheet_id, sheet_out, group_keys)
    # whoever reads the result looks its sheets up anew, so the lines shouldn't be shuffled for that
    sheets = lookup_side(sheets.select(*[F.col(k).alias(f"_s_{k}") for k in group_keys], sheet_out), MAX_SHEETS_SENT, groups)
    return guarded_left_join(numbered, sheets, [F.col(k) for k in group_keys],
                             [f"_s_{k}" for k in group_keys], salt=F.col(salt),
                             active=F.col(line_out).isNotNull())
