"""Help for lines that did not resolve: a likely variant from the description, and
counted quantities that look implausible against the loaded history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import fold_text
from stocktally.operators.joins import guarded_left_join
from stocktally.operators.resolve import first_match


def description_key(c) -> F.Column:
    """Comparable form of a whole item description: upper case, Latin accents removed,
    punctuation and repeated spaces collapsed."""
    return F.nullif(fold_text(F.col(c) if isinstance(c, str) else c), F.lit(""))


def without_remark(c: str) -> F.Column:
    """A description without what follows its last ' – ' or ' - '."""
    return F.regexp_replace(c, r"(?s)\s+[–-]\s+(?!.*\s[–-]\s).*$", "")


def description_index(variants: DataFrame, products: DataFrame) -> DataFrame:
    """One suggested variant per description key.  Keys come from the variant's short
    description and, with lower priority, from its product's description.  Among
    variants sharing a key the main variant (variant id = product id) wins, then the
    lowest ids; ``candidates`` tells how many variants shared it."""
    by_short = variants.select("product_id", "variant_id",
                               description_key("short_description").alias("desc_key"),
                               F.lit(0).alias("_prio"), F.lit("short_description").alias("matched_on"))
    by_product = (variants.select("product_id", "variant_id")
                  .join(products.select("product_id", description_key("description").alias("desc_key")),
                        "product_id")
                  .select("product_id", "variant_id", "desc_key", F.lit(1).alias("_prio"),
                          F.lit("product_description").alias("matched_on")))
    cands = (by_short.unionByName(by_product).where(F.col("desc_key").isNotNull())
             .withColumn("_not_main", F.col("variant_id") != F.col("product_id")))
    best = first_match(cands, ["desc_key"], ["_prio", "_not_main", "product_id", "variant_id"],
                       ["product_id", "variant_id", "matched_on"])
    counts = (cands.select("desc_key", "product_id", "variant_id").distinct()
              .groupBy("desc_key").agg(F.count(F.lit(1)).alias("candidates")))
    return best.join(counts, "desc_key")


def suggest_variants(unresolved: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """For each unresolved line (with ``description`` and ``line_uid``), the suggested
    product and variant, what matched, and how many variants shared that description.

    The whole description is looked up first; only if no item has it, the text before its last
    remark is."""
    index = description_index(variants, products).select(
        F.col("desc_key").alias("_k"), F.col("product_id").alias("suggested_product_id"),
        F.col("variant_id").alias("suggested_variant_id"), "matched_on", "candidates")
    found = guarded_left_join(unresolved, index, [description_key("description")], ["_k"],
                              salt=F.col("line_uid"))
    names = index.columns[1:]
    second = index.select("_k", *[F.col(c).alias(f"_short_{c}") for c in names])
    found = guarded_left_join(found, second, [description_key(without_remark("description"))], ["_k"],
                              salt=F.col("line_uid"), active=F.col("suggested_variant_id").isNull())
    return (found.withColumns({c: F.coalesce(c, f"_short_{c}") for c in names})
            .drop(*[f"_short_{c}" for c in names]))


ITEM_AND_PLACE = ["product_id", "variant_id", "company_id", "location_id"]


def earlier_counts(facts: DataFrame, days: DataFrame) -> DataFrame:
    """For each item, place and day of ``days``: number, mean and spread of the logarithms of the
    quantities counted there on earlier days.

    Counts are added up per day first, so the running sums go over one row per day, not per count."""
    log = F.ln(F.col("quantity").cast("double"))
    sums = ["_n", "_sum", "_squares"]
    per_day = facts.where(F.col("quantity") > 0).groupBy(*ITEM_AND_PLACE, "count_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(log).alias("_sum"), F.sum(log * log).alias("_squares"),
        F.lit(False).alias("_asked"))
    asked = days.select(*ITEM_AND_PLACE, "count_date").distinct().select(
        "*", F.lit(0).alias("_n"), *[F.lit(0.0).alias(c) for c in sums[1:]], F.lit(True).alias("_asked"))
    timeline = per_day.unionByName(asked).groupBy(*ITEM_AND_PLACE, "count_date").agg(
        *[F.sum(c).alias(c) for c in sums], F.bool_or("_asked").alias("_asked"))
    before = Window.partitionBy(*ITEM_AND_PLACE).orderBy("count_date").rowsBetween(Window.unboundedPreceding, -1)
    past = timeline.select(*ITEM_AND_PLACE, "count_date", "_asked", *[F.sum(c).over(before).alias(c) for c in sums])
    mean = F.col("_sum") / F.col("_n")
    spread = F.sqrt(F.greatest(F.col("_squares") / F.col("_n") - mean * mean, F.lit(0.0)))
    return past.where(F.col("_asked") & (F.col("_n") > 0)).select(
        *ITEM_AND_PLACE, "count_date", F.col("_n").alias("history_lines"), mean.alias("_mean"), spread.alias("_spread"))


def unusual_counts(lines: DataFrame, facts: DataFrame, min_history: int = 5, fence: float = 3.0) -> DataFrame:
    """Accepted count lines whose quantity is far from what was counted before their day for the same
    item at the same company and location.

    Quantities are compared as ratios: one is unusual if it is more than ``fence`` standard deviations
    of the logarithm away from the usual (geometric mean) quantity.  A deviation is taken as at least
    a quarter, and an item needs ``min_history`` earlier counts."""
    past = earlier_counts(facts, lines)
    keys = [*ITEM_AND_PLACE, "count_date"]
    past = past.withColumnsRenamed({c: f"_k_{c}" for c in keys})
    joined = guarded_left_join(lines, past, [F.col(c) for c in keys], [f"_k_{c}" for c in keys], salt=F.col("line_uid"))
    width = F.lit(fence) * F.greatest(F.col("_spread"), F.lit(0.25))
    away = F.ln(F.col("quantity").cast("double")) - F.col("_mean")
    reason = F.when(away > width, "above usual range").when(away < -width, "below usual range")

    def quantity(log: F.Column) -> F.Column:
        return F.exp(log).try_cast("decimal(20,3)")

    return (joined.where(F.col("history_lines") >= min_history).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*S.LINE_ID, *ITEM_AND_PLACE, "count_date", "quantity", F.col("history_lines").cast("bigint"),
                    quantity(F.col("_mean")).alias("usual"), quantity(F.col("_mean") - width).alias("low_fence"),
                    quantity(F.col("_mean") + width).alias("high_fence"), "reason"))
