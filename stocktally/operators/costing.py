"""Unit-cost fill from the price policy, under the strict and the lenient priority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.functions.numbers import first_positive, truncate_decimal
from stocktally.operators.joins import guarded_left_join
from stocktally.schemas import LENIENT_COST_NOTE, NOTE_DEFAULT_COST, NOTE_POLICY_COST, POLICY_COST

POLICY_KEYS = ["product_id", "variant_id", "company_id"]
COST_FIELDS = ["managerial_cost", "last_purchase_cost", "invoice_cost", "replacement_cost"]
# Which cost each profile takes first, in priority order.
STRICT_PRIORITY = ("managerial_cost", "last_purchase_cost", "invoice_cost", "replacement_cost")
LENIENT_PRIORITY = ("invoice_cost", "last_purchase_cost", "replacement_cost", "managerial_cost")
SOURCE_NAMES = {"managerial_cost": "managerial", "last_purchase_cost": "last_purchase",
                "invoice_cost": "invoice", "replacement_cost": "replacement"}


def policy_rows(price_policy: DataFrame) -> DataFrame:
    """One policy row per (product, variant, company): among repeats the one with the
    smallest (managerial, last purchase, invoice, replacement), nulls first.  Costs are
    widened to DECIMAL(31,7).  A mergeable min, reduced map-side."""
    widened = price_policy.select(*POLICY_KEYS, *[F.col(c).cast(POLICY_COST).alias(c) for c in COST_FIELDS])
    best = widened.groupBy(*POLICY_KEYS).agg(
        F.min(F.struct(*[F.col(c) for c in COST_FIELDS])).alias("_p"))
    return best.select(*POLICY_KEYS, *[F.col(f"_p.{c}").alias(c) for c in COST_FIELDS])


def effective_policy_cost(price_policy: DataFrame) -> DataFrame:
    """Per key, the cost the strict import takes: the first positive cost in strict
    priority, truncated to 6 places, named by ``source``; else 1 with source 'default'."""
    rows = policy_rows(price_policy)
    chosen = first_positive(*STRICT_PRIORITY)
    source = F.coalesce(*[F.when(F.col(c) > 0, F.lit(SOURCE_NAMES[c])) for c in STRICT_PRIORITY],
                        F.lit("default"))
    cost = F.coalesce(truncate_decimal(chosen, 6, 31), F.lit(1).cast("decimal(31,6)"))
    return rows.select(*POLICY_KEYS, cost.alias("cost"), source.alias("source"))


def strict_policy_choice() -> Column:
    """The strict cost over the policy columns: the first positive one in strict order, truncated to
    6 places; null if none is positive."""
    return truncate_decimal(first_positive(*STRICT_PRIORITY), 6, 31)


def costs_by_item(price_policy: DataFrame, choice: Column) -> DataFrame:
    """Per (product, variant) the ``choice`` over its policy rows as a map ``_costs`` from company to cost, without
    companies for which it is null.  Beside an item's key it saves those who find the item a second lookup."""
    chosen = policy_rows(price_policy).select(*POLICY_KEYS, choice.alias("_cost")).where("company_id is not null and _cost is not null")
    pair = F.struct(F.col("company_id").cast("bigint"), "_cost")
    return chosen.groupBy("product_id", "variant_id").agg(F.map_from_entries(F.collect_list(pair)).alias("_costs"))


def fill_cost_strict(cost: Column, policy_cost: Column) -> tuple[Column, Column]:
    """Strict fill: a cost > 0 is kept; otherwise the policy cost, or 1.  Returns
    (cost, note)."""
    keep = F.coalesce(cost > 0, F.lit(False))
    filled = F.when(keep, cost.cast("decimal(38,6)")).otherwise(
        F.coalesce(policy_cost.cast("decimal(38,6)"), F.lit(1).cast("decimal(38,6)")))
    note = (F.when(keep, F.lit(None).cast("string"))
            .when(policy_cost.isNotNull(), F.lit(NOTE_POLICY_COST))
            .otherwise(F.lit(NOTE_DEFAULT_COST)))
    return filled, note


def lenient_policy_choice() -> Column:
    """The lenient replacement cost over the joined policy columns: first positive in
    lenient order, else 1, truncated to 2 places."""
    return F.coalesce(truncate_decimal(first_positive(*LENIENT_PRIORITY), 2, 31),
                      F.lit(1).cast("decimal(31,2)"))


def fill_cost_lenient(cost: Column, policy_found: Column, replacement: Column) -> tuple[Column, Column]:
    """Lenient fill: only when the cost is null or <= 0 and a policy row exists.
    Returns (cost, note)."""
    needs = F.coalesce(cost <= 0, F.lit(True)) & policy_found
    return (F.when(needs, replacement).otherwise(cost),
            F.when(needs, F.lit(LENIENT_COST_NOTE)))


def with_policy(df: DataFrame, price_policy: DataFrame, keys: list[Column], salt: Column,
                active: Column | None = None) -> DataFrame:
    """Left-join the deduplicated policy row on (product, variant, company) for active
    rows; adds the four costs and ``_policy_found``."""
    pol = policy_rows(price_policy).withColumn("_policy_found", F.lit(True))
    return guarded_left_join(df, pol, keys, POLICY_KEYS, salt=salt, active=active)


def fill_facts_strict(facts: DataFrame, price_policy: DataFrame) -> DataFrame:
    """Strict cost fill over count facts (one output row per fact row)."""
    joined = with_policy(facts, price_policy, [F.col("product_id"), F.col("variant_id"), F.col("company_id")],
                         salt=F.col("line_uid"), active=~F.coalesce(F.col("unit_cost") > 0, F.lit(False)))
    cost, note = fill_cost_strict(F.col("unit_cost"), strict_policy_choice())
    return joined.select("sheet_id", "line_no", "product_id", "variant_id", "company_id",
                         cost.cast("decimal(31,6)").alias("unit_cost"), note.alias("cost_note"))


def fill_facts_lenient(facts: DataFrame, price_policy: DataFrame) -> DataFrame:
    """Lenient cost fill over count facts (one output row per fact row)."""
    joined = with_policy(facts, price_policy, [F.col("product_id"), F.col("variant_id"), F.col("company_id")],
                         salt=F.col("line_uid"), active=F.coalesce(F.col("unit_cost") <= 0, F.lit(True)))
    cost, note = fill_cost_lenient(F.col("unit_cost"), F.col("_policy_found").isNotNull(),
                                   lenient_policy_choice())
    return joined.select("sheet_id", "line_no", "product_id", "variant_id", "company_id",
                         cost.cast("decimal(31,6)").alias("unit_cost"), note.alias("cost_note"))
