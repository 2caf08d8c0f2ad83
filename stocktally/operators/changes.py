"""Post-load audit findings that are brought up to date with what changed, instead of being made anew.

A finding comes from one fact and the master rows of its variant, company and place.  So only facts that were
added or removed, and facts whose master rows changed, can change the findings; all others are left alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktally.operators.audits import ALL_COLUMNS, all_findings
from stocktally.operators.joins import checked_broadcast
from stocktally.session import stored

FINDING = ["check_name", *ALL_COLUMNS]
FACT = ["product_id", "variant_id", "company_id", "location_id", "sheet_id", "lot_id", "quantity", "unit_cost"]


class AuditedData(NamedTuple):
    """One version of the tables that the post-load audits read."""

    counts: DataFrame
    variants: DataFrame
    lots: DataFrame
    companies: DataFrame
    locations: DataFrame


def row_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that the two tables don't hold equally often, with the difference as ``change``; nulls are equal."""
    sides = [df.select(*columns, F.lit(n).cast("bigint").alias("change")) for df, n in ((before, -1), (after, 1))]
    return (sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("change").alias("change"))
            .where(F.col("change") != 0))


def _touched(counts: DataFrame, before: AuditedData, after: AuditedData) -> DataFrame:
    """The facts with ``_touched``: whether a master row that they are checked against changed."""
    columns = {"variant_id": (("variants", ["product_id", "variant_id", "short_description", "lot_flag", "inactive_flag"]),
                              ("lots", ["lot_id", "variant_id"])),
               "company_id": (("companies", ["company_id", "legal_name"]),),
               "location_id": (("locations", ["location_id", "location_name"]),)}
    touched = F.lit(False)
    for key, tables in columns.items():
        changed = None
        for name, read in tables:
            keys = row_changes(getattr(before, name), getattr(after, name), read).select(F.col(key).alias(f"_{key}"))
            changed = keys if changed is None else changed.unionByName(keys)
        counts = counts.join(checked_broadcast(changed.distinct()), F.col(key) == F.col(f"_{key}"), "left")
        touched = touched | F.col(f"_{key}").isNotNull()
    return counts.withColumn("_touched", touched).select(*FACT, "_side", "_touched")


def finding_changes(before: AuditedData, after: AuditedData) -> DataFrame:
    """The findings that appear or vanish between two versions of the data, with ``change``: how many more there are."""
    sides = [data.counts.select(*FACT, F.lit(side).alias("_side")) for data, side in ((before, "before"), (after, "after"))]
    facts = stored(_touched(sides[0].unionByName(sides[1]), before, after), "audited-facts")
    other = facts.where("not _touched")
    moved = row_changes(*(other.where(F.col("_side") == side) for side in ("before", "after")), FACT)
    moved = stored(moved.select(*FACT, "change", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("change")))), "moved-facts")
    found = []
    for data, side, sign in ((before, "before", -1), (after, "after", 1)):
        rows = facts.where(F.col("_touched") & (F.col("_side") == side)).select(*FACT).unionByName(
            moved.where(F.signum("change") == sign).select(*FACT))
        found.append(all_findings(rows, data.variants, data.lots, data.companies, data.locations))
    return row_changes(*found, FINDING)


def counted_findings(data: AuditedData) -> DataFrame:
    """All findings of a version, each once, with how often it stands there as ``copies``."""
    return all_findings(*data).groupBy(*FINDING).agg(F.count(F.lit(1)).alias("copies"))


def with_changes(findings: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored findings and changes in one table: ``copies_before`` and ``copies_after`` of each finding."""
    rows = findings.select(*FINDING, "copies", F.lit(0).cast("bigint").alias("change")).unionByName(
        changes.select(*FINDING, F.lit(0).cast("bigint").alias("copies"), "change"))
    return rows.groupBy(*FINDING).agg(F.sum("copies").alias("copies_before"),
                                      (F.sum("copies") + F.sum("change")).alias("copies_after"))
