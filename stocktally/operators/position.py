"""What stock the loaded counts leave: latest positions, their comparison, double counts and open codes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.operators.costing import POLICY_KEYS, effective_policy_cost
from stocktally.operators.joins import checked_broadcast
from stocktally.session import stored

ITEM_AND_PLACE = ["company_id", "location_id", "product_id", "variant_id"]
QUANTITY_SUM, VALUE_SUM = "decimal(38,3)", "decimal(38,9)"


def exact_product(quantity: Column, cost: Column) -> Column:
    """quantity (3 places) times cost (6 places) with all nine places, which Spark rounds away for wide
    decimals.  The whole and the broken part of the cost are multiplied apart."""
    quantity, whole = quantity.cast("decimal(18,3)"), F.floor(cost)
    broken = (cost - whole).cast("decimal(6,6)")
    return ((quantity * whole.cast("decimal(19,0)")).cast("decimal(37,9)")
            + (quantity * broken).cast("decimal(37,9)")).cast(VALUE_SUM)


def _day_totals(facts: DataFrame) -> DataFrame:
    """What was counted of each item at each place and day: lines, quantity, value of lines with a cost
    (``known``) and quantity of those without (``uncosted``)."""
    costed = F.coalesce(F.col("unit_cost") > 0, F.lit(False))
    quantity = F.coalesce("quantity", F.lit(0).cast(S.QTY))
    return facts.groupBy(*ITEM_AND_PLACE, "count_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(quantity).alias("quantity"),
        F.sum(F.when(costed, quantity * F.col("unit_cost").cast(S.COST))).alias("known"),
        F.sum(F.when(~costed, quantity)).alias("uncosted"))


def _valued(totals: DataFrame, price_policy: DataFrame) -> DataFrame:
    """Totals with their ``value``: lines without a cost take it from the price policy, or 1."""
    costs = effective_policy_cost(price_policy).select(*POLICY_KEYS, "cost")
    filled = exact_product(F.coalesce("uncosted", F.lit(0)), F.coalesce("cost", F.lit(1)))
    value = F.coalesce("known", F.lit(0)).cast("decimal(37,9)") + filled.cast("decimal(36,9)")
    return totals.join(costs, POLICY_KEYS, "left").withColumns(
        {"quantity": F.col("quantity").cast(QUANTITY_SUM), "value": value.cast(VALUE_SUM)})


def latest_position(facts: DataFrame, price_policy: DataFrame) -> DataFrame:
    """Per company, location and item: the lines, quantity and value of its latest count day.

    Facts without a positive cost are valued from the price policy, or at 1.  That cost is the same
    for all of an item's facts in a company, so it is looked up once per position, after adding up."""
    last = _day_totals(facts).groupBy(*ITEM_AND_PLACE).agg(
        F.max(F.struct("count_date", "lines", "quantity", "known", "uncosted")).alias("_last"))
    return _valued(last.select(*ITEM_AND_PLACE, "_last.*"), price_policy).select(
        *ITEM_AND_PLACE, "count_date", "lines", "quantity", "value")


def month_end_values(facts: DataFrame, price_policy: DataFrame, first: date, last: date) -> DataFrame:
    """Items, quantity and value of the stock at each place at each month end from ``first`` to ``last``, as the
    counts up to that day say.

    A count adds to the first month end that sees it, and the item's next count takes it off again, so a place's
    stock is a running sum over its months; nothing is repeated for months without counts."""
    place = ["company_id", "location_id"]
    by_day = Window.partitionBy(*ITEM_AND_PLACE).orderBy("count_date")
    counts = _valued(_day_totals(facts), price_policy).withColumn("_next", F.lead("count_date").over(by_day))
    sums = {"items": F.lit(1), "quantity": F.col("quantity"), "value": F.col("value")}
    change = F.array(*[F.struct(F.when(F.col(day).isNotNull(), F.greatest(F.last_day(day), F.lit(first))).alias("month_end"),
                                *[(v if sign > 0 else -v).alias(c) for c, v in sums.items()])
                       for day, sign in (("count_date", 1), ("_next", -1))])
    changes = (counts.select(*place, F.inline(change)).where(F.col("month_end") <= F.lit(last))
               .groupBy(*place, "month_end").agg(*[F.sum(c).alias(c) for c in sums]))
    months = F.explode(F.transform(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")), F.last_day))
    every = changes.select(*place).distinct().select(*place, months.alias("month_end"))
    so_far = Window.partitionBy(*place).orderBy("month_end")
    kinds = {"items": "bigint", "quantity": QUANTITY_SUM, "value": VALUE_SUM}
    return (every.join(changes, [*place, "month_end"], "left")
            .select("month_end", *place, *[F.sum(c).over(so_far).cast(kind).alias(c) for c, kind in kinds.items()])
            .where("items > 0"))


def position_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Items whose position is in only one of two position tables, or differs in day, quantity or value."""
    compared = ("count_date", "quantity", "value")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*ITEM_AND_PLACE, F.lit(True).alias(f"_{name}"),
                         *[F.col(c).alias(f"{name}_{c}") for c in compared])

    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~same, "changed"))
    return (side(old, "old").join(side(new, "new"), ITEM_AND_PLACE, "full").withColumn("change", change)
            .where("change is not null")
            .select(*ITEM_AND_PLACE, "change", *[f"{name}_{c}" for c in compared for name in ("old", "new")]))


def in_latest_landing(lines: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Adds ``_latest``: whether a line belongs to the newest landing of its file, judged over
    ``landings`` (file names and times) or over the lines themselves."""
    newest = ((lines if landings is None else landings).groupBy("file_name")
              .agg(F.max("received_ts").alias("_newest")))  # one row per file
    return (lines.join(checked_broadcast(newest), "file_name")
            .withColumn("_latest", F.col("received_ts") == F.col("_newest")).drop("_newest"))


def double_counted(outcomes: DataFrame) -> DataFrame:
    """Loaded stock per item, place and day that is there more than once, because a file landed again or
    a landed line was stored twice; with what the latest landings alone would load."""
    item = ["company_id", "location_id", "count_date", "product_id", "variant_id"]
    loaded = in_latest_landing(outcomes).where("status = 'Success'")
    # rows of one landed line are copies, so one of them is enough
    per_line = loaded.groupBy(*item, *S.LINE_ID).agg(
        F.max("_latest").alias("_latest"), F.count(F.lit(1)).alias("_copies"), F.max("quantity").alias("_quantity"),
        F.sum("quantity").alias("_loaded"))
    needed = F.col("_latest")
    return (per_line.groupBy(*item).agg(
        F.sum("_copies").alias("loaded_lines"), F.count_if(needed).alias("needed_lines"),
        F.sum("_loaded").cast(QUANTITY_SUM).alias("loaded_quantity"),
        F.coalesce(F.sum(F.when(needed, F.col("_quantity"))), F.lit(0)).cast(QUANTITY_SUM).alias("needed_quantity"))
        .where("loaded_lines > needed_lines"))


def unresolved_codes(evaluated: DataFrame) -> DataFrame:
    """The codes of lines whose item was not found, with the lines, files and quantity that wait on each
    and the description that most of them carry.  Takes lines that the strict rules evaluated."""
    mode = F.col("n_match_mode")

    def number(c: str) -> Column:
        return F.regexp_replace(c, "^0+(?=.)", "")

    codes = ["match_mode", "code", "second_code"]
    waiting = (evaluated.where(F.col("_reached4") & ~F.col("_found")).select(
        mode.alias("match_mode"),
        F.when(mode == "CPD", number("n_product_code")).when(mode == "CPE", number("n_external_code"))
        .when(mode == "CBA", number("n_barcode")).otherwise(F.col("n_product_code")).alias("code"),
        F.when(mode == "CPD", number("n_variant_code")).when(mode == "CCO", F.col("n_variant_code"))
        .otherwise(F.lit("")).alias("second_code"),
        F.col("n_description").alias("description"), "file_name", F.col("_qty").alias("quantity"))
        .groupBy(*codes, "description", "file_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))
    waiting = stored(waiting, "unresolved-codes")  # read twice below
    totals = waiting.groupBy(*codes).agg(
        F.sum("lines").alias("lines"), F.count_distinct("file_name").alias("files"),
        F.sum("quantity").cast(QUANTITY_SUM).alias("quantity"))
    usual = (waiting.where("description is not null").groupBy(*codes, "description").agg((-F.sum("lines")).alias("_n"))
             .groupBy(*codes).agg(F.min(F.struct("_n", "description")).alias("_usual")))
    return totals.join(usual, codes, "left").select(*codes, "lines", "files", "quantity", "_usual.description")
