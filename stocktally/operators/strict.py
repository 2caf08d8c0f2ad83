"""The strict import rules: a line leaves at the first failing stage.

Stages: 1 key format, 2 business rules, 3 product codes for the line's mode,
4 product found, (cost fill), 5 variant not lot-controlled, 6 values fit the fact
table.  An import that keeps lots leaves out the two rules that refuse them.  All stages are evaluated as columns of one plan; two joins touch the count
lines at scale (the product key index and the price policy), both shuffle-safe
against hot keys, and the domain tables are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import as_long, joined, norm, strict_date, strict_decimal
from stocktally.functions.text import packed, unpacked
from stocktally.operators.costing import costs_by_item, fill_cost_strict, strict_policy_choice
from stocktally.operators.joins import guarded_left_join, lookup_side
from stocktally.operators.lots import loaded_lot, with_lot_actions
from stocktally.operators.numbering import number_sheets_and_lines
from stocktally.operators.resolve import (INDEX_KEYS, key_sources, probe_keys, product_key_index,
                                          resolve_company_location_strict)
from stocktally.operators.rule_tables import STRICT_RULES, rule_messages
from stocktally.session import stored
from stocktally.sources.tables import Masters


def _raw_fields(text: bool | Sequence[str]) -> list[str]:
    """The columns of landed text that ``text`` asks for: all, none or those of some fields."""
    return [f"raw_{c}" for c in (S.CONTENT_FIELDS if text is True else text or ())]


@dataclass(frozen=True)
class StrictLookups:
    """Master data in the form the strict rules look it up: one row per item key, with the item's policy costs."""

    companies: DataFrame
    locations: DataFrame
    items: DataFrame

    @classmethod
    def of(cls, masters: Masters) -> "StrictLookups":
        return cls(masters.companies, masters.locations, lookup_side(cls._items(masters), source=key_sources(
            masters.variants, masters.case_barcodes, masters.legacy_products)))

    @classmethod
    def stored(cls, masters: Masters) -> "StrictLookups":
        """The same with the item keys written once, for jobs that look things up again and again."""
        return cls(masters.companies, masters.locations, lookup_side(stored(cls._items(masters), "item-keys")))

    @staticmethod
    def _items(masters: Masters) -> DataFrame:
        index = product_key_index(masters.variants, masters.case_barcodes, masters.legacy_products, check_legacy_targets=True)
        return index.join(costs_by_item(masters.price_policy, strict_policy_choice()), ["product_id", "variant_id"], "left").select(
            *INDEX_KEYS, F.col("product_id").alias("_product_id"), F.col("variant_id").alias("_variant_id"),
            F.col("lot_controlled").alias("_lot_controlled"), "_costs")


def normalize_fields(lines: DataFrame) -> DataFrame:
    """The twelve content fields normalised (trim, upper case, ''/'NULL' -> null)."""
    return lines.select(*[norm(c).alias(c) if c in S.CONTENT_FIELDS else F.col(c) for c in lines.columns])


def _n(c: str) -> Column:
    return F.col(f"n_{c}")


def key_format_messages() -> Column:
    return rule_messages(rule for rule in STRICT_RULES if rule.stage == 1)


def business_rule_messages(keep_lots: bool = False) -> Column:
    return rule_messages(rule for rule in STRICT_RULES if rule.stage == 2 and not (keep_lots and rule.field == "lot"))


def product_code_messages() -> tuple[Column, Column]:
    """(messages, step name) of stage 3 for the line's mode."""
    msgs = F.array().cast("array<string>")
    step = F.lit(None).cast("string")
    for mode in reversed(S.MATCH_MODES):
        rules = [rule for rule in STRICT_RULES if rule.stage == 3 and rule.match_mode == mode]
        msgs = F.when(_n("match_mode") == mode, rule_messages(rules)).otherwise(msgs)
        step = F.when(_n("match_mode") == mode, F.lit(S.STEP_CODES[mode])).otherwise(step)
    return msgs, step


def _fits_int32(c: Column) -> Column:
    return F.coalesce(c.between(S.INT32_MIN, S.INT32_MAX), F.lit(True))


def _fits_decimal(c: Column, precision: int, scale: int) -> Column:
    return c.isNull() | c.try_cast(f"decimal({precision},{scale})").isNotNull()


def with_decimal_mark(c: Column, mark: str) -> Column:
    """A number's text with ``mark`` as its decimal mark rewritten to use a point: with ',' the
    points only group digits and are dropped."""
    if mark not in (".", ","):
        raise ValueError(f"decimal_mark must be '.' or ',', not {mark!r}")
    return c if mark == "." else F.translate(c, ",.", ".")


def without_cost(lines: DataFrame, decimal_mark: str = ".") -> DataFrame:
    """The landed lines that bring no positive cost, which are all that the cost fill can change."""
    cost = strict_decimal(with_decimal_mark(norm("unit_cost"), decimal_mark), 6)
    return lines.where(~F.coalesce(cost > 0, F.lit(False)))


def read_values(lines: DataFrame, companies: DataFrame, locations: DataFrame, decimal_mark: str = ".") -> DataFrame:
    """Lines with their landed text as ``raw_*``, the normalised fields ``n_*`` and what these stand for:
    ``company_id``, ``location_id``, ``_qty``, ``_cost`` and ``_date``."""
    df = lines.select(*S.LINE_ID, "line_uid", *[F.col(c).alias(f"raw_{c}") for c in S.CONTENT_FIELDS],
                      *[norm(c).alias(f"n_{c}") for c in S.CONTENT_FIELDS])
    df = df.withColumns({"_qty": strict_decimal(with_decimal_mark(_n("quantity"), decimal_mark), 3),
                         "_cost": strict_decimal(with_decimal_mark(_n("unit_cost"), decimal_mark), 6),
                         "_date": strict_date(_n("count_date"))})
    return resolve_company_location_strict(df, companies, locations, as_long(_n("company")), as_long(_n("location")))


def _checked(lines: DataFrame, lookups: StrictLookups, decimal_mark: str, keep_lots: bool) -> DataFrame:
    """Stages 1-3, which need no item."""
    no_messages = F.array().cast("array<string>")
    df = read_values(lines, lookups.companies, lookups.locations, decimal_mark).withColumn("_e1", key_format_messages())
    df = df.withColumn("_e2", F.when(F.size("_e1") == 0, business_rule_messages(keep_lots)).otherwise(no_messages))
    msgs3, step3 = product_code_messages()
    passed2 = (F.size("_e1") == 0) & (F.size("_e2") == 0)
    df = df.withColumns({"_e3": F.when(passed2, msgs3).otherwise(no_messages), "_step3": step3})
    return df.withColumn("_reached4", passed2 & (F.size("_e3") == 0))


def _with_items(df: DataFrame, lookups: StrictLookups, keep_lots: bool) -> DataFrame:
    """Stages 4 and 5 and the cost fill of checked lines."""
    keys = probe_keys(_n("match_mode"), as_long, _n("product_code"), _n("variant_code"), _n("external_code"), _n("barcode"))
    df = guarded_left_join(df, lookups.items, keys, list(INDEX_KEYS), salt=F.col("line_uid"),
                           active=F.col("_reached4"))
    df = df.withColumn("_found", F.col("_reached4") & F.col("_variant_id").isNotNull())
    cost, note = fill_cost_strict(F.col("_cost"), F.try_element_at("_costs", F.col("company_id").cast("bigint")))
    refused = F.lit(False) if keep_lots else F.coalesce(F.col("_lot_controlled"), F.lit(False))
    return df.withColumns({
        "_cost_final": F.when(F.col("_found"), cost), "_cost_note": F.when(F.col("_found"), note),
        "_passed5": F.col("_found") & ~refused}).drop("_costs")


def _lookups(masters: Masters | StrictLookups) -> StrictLookups:
    return masters if isinstance(masters, StrictLookups) else StrictLookups.of(masters)


def evaluate(lines: DataFrame, masters: Masters | StrictLookups, decimal_mark: str = ".",
             keep_lots: bool = False) -> DataFrame:
    """Stages 1-5 and the cost fill for every line (no numbering yet).

    Keeps the landed text as ``raw_*`` and adds the normalised fields ``n_*``, ``_e1``/``_e2``/``_e3``
    (stage messages), ``_step3``, ``_reached4``, ``_found``, ``_passed5``, resolved
    ``_product_id``/``_variant_id``, ``company_id``, ``location_id``, parsed ``_qty``/``_cost``/``_date``,
    ``_cost_final`` and ``_cost_note``.
    """
    lookups = _lookups(masters)
    return _with_items(_checked(lines, lookups, decimal_mark, keep_lots), lookups, keep_lots)


def _outcome_before_loading(lines: DataFrame, masters: Masters | StrictLookups, text: bool | Sequence[str], decimal_mark: str,
                            keep_lots: bool) -> DataFrame:
    """What stages 1-5 decided about each line, without the columns they worked on.

    Step and error of the first three stages are settled before the lines are shuffled to their items, so that
    messages and normalised fields stay behind.  The landed text travels only if asked for, packed as ``_text``."""
    lookups = _lookups(masters)
    step = (F.when(F.size("_e1") > 0, F.lit(S.STEP_KEYS))
            .when(F.size("_e2") > 0, F.lit(S.STEP_RULES))
            .when(F.size("_e3") > 0, F.col("_step3")))
    error = (F.when(F.size("_e1") > 0, joined(F.col("_e1")))
             .when(F.size("_e2") > 0, joined(F.col("_e2")))
             .when(F.size("_e3") > 0, joined(F.col("_e3"))))
    checked = _checked(lines, lookups, decimal_mark, keep_lots).withColumns({"_early_step": step, "_early_error": error})
    if text:
        checked = checked.withColumn("_text", packed(_raw_fields(text)))
    df = _with_items(checked, lookups, keep_lots)
    kept = {"company_id": "company_id", "location_id": "location_id", "count_date": "_date", "_qty": "_qty",
            "_cost_final": "_cost_final"}
    if keep_lots:
        kept |= {"_lot": "n_lot", "_lot_controlled": "_lot_controlled"}
    late_step = (F.when(~F.col("_found"), F.lit(S.STEP_PRODUCT)).when(~F.col("_passed5"), F.lit(S.STEP_LOT))
                 .otherwise(F.lit(S.STEP_OUTPUT)))
    late_error = F.when(~F.col("_found"), F.lit(S.MSG_NOT_FOUND)).when(~F.col("_passed5"), F.lit(S.MSG_LOT_CONTROLLED))
    return df.select(
        *S.LINE_ID, "line_uid", *["_text"] * bool(text), "_passed5",
        F.when(F.col("_reached4"), late_step).otherwise(F.col("_early_step")).alias("step_name"),
        F.when(F.col("_reached4"), late_error).otherwise(F.col("_early_error")).alias("_error"),
        F.when(F.col("_reached4"), F.col("_product_id")).alias("product_id"),
        F.when(F.col("_reached4"), F.col("_variant_id")).alias("variant_id"),
        *[F.when(F.col("_passed5"), F.col(c)).alias(name) for name, c in kept.items()],
        F.col("_cost_note").alias("cost_note"))


def unloadable_column() -> Column:
    """Name of the first value of a stage-5 survivor that does not fit the fact table."""
    whole = ("location_id", "company_id", "sheet_id", "seq_no", "product_id", "variant_id")
    checks = [*[(c, _fits_int32(F.col(c))) for c in whole],
              ("quantity", _fits_decimal(F.col("_qty"), 12, 3)),
              ("unit_cost", _fits_decimal(F.col("_cost_final"), 15, 6))]
    return F.when(F.col("_passed5"), F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def unloadable_message(column: Column) -> Column:
    """Stage-6 refusal text, naming the fact column that does not fit."""
    return F.concat(F.lit("Valor nao cabe na coluna "), column)


def normalized_fields() -> list[Column]:
    """The twelve normalised content fields, recomputed from the landed ``raw_*`` text."""
    return [norm(F.col(f"raw_{c}")).alias(c) for c in S.CONTENT_FIELDS]


def _with_loading_outcome(df: DataFrame, lots: DataFrame | None = None) -> DataFrame:
    """Stage 6 and the final status of numbered lines; with ``lots`` also the lot that each line is loaded under."""
    fail = unloadable_column()
    if lots is not None:
        fail = F.coalesce(fail, F.when(F.length(loaded_lot()) > S.MAX_LOT_CHARS, F.lit("lot_id")))
    df = df.withColumn("_fail6", fail)
    success = F.col("_passed5") & F.col("_fail6").isNull()
    if lots is not None:
        df = with_lot_actions(df, lots, success)
    return df.withColumns({
        "status": F.when(success, F.lit("Success")).otherwise(F.lit("Error")),
        "error_description": F.coalesce("_error", unloadable_message(F.col("_fail6"))),
        "quantity": F.col("_qty").try_cast(S.QTY), "unit_cost": F.col("_cost_final").try_cast(S.COST)})


OUTCOME_COLUMNS = ("status", "step_name", "error_description", "product_id", "variant_id", "company_id",
                   "location_id", "count_date", "quantity", "unit_cost", "cost_note", "sheet_id", "seq_no")


def import_strict(lines: DataFrame, masters: Masters | StrictLookups, first_sheet_id: int = 1, text: bool | Sequence[str] = False,
                  decimal_mark: str = ".", lots: DataFrame | None = None, accepted_only: bool = False) -> DataFrame:
    """Every count line with its strict outcome, sheet and line number.

    Lines passing stages 1-5 are numbered: one sheet per (company, location, day),
    ranked from ``first_sheet_id``, and ``seq_no`` 1..N ordered by (company, location,
    day, received_ts, file_name, line_no).  The evaluated rows are stored once (sorted)
    under the checkpoint folder by the numbering step.  ``text`` keeps the landed text as
    ``raw_*`` for reports and audits; ``decimal_mark`` is the mark that quantities and costs use.
    With ``lots``, the registered ones, lines keep their lots and get ``lot_id`` and ``lot_action``.
    ``accepted_only`` leaves out the lines that stages 1-5 reject, which have no number, before anything is shuffled for them.
    """
    keep_lots = lots is not None
    evaluated = _outcome_before_loading(lines, masters, text, decimal_mark, keep_lots)
    if accepted_only:
        evaluated = evaluated.where("_passed5")
    numbered = number_sheets_and_lines(
        evaluated, eligible=F.col("_passed5"), first_sheet_id=first_sheet_id,
        line_order=("received_ts", "file_name", "line_no", "line_uid"), label="strict-import",
        finish=(lambda df: unpacked(df, "_text", _raw_fields(text))) if text else None)
    return _with_loading_outcome(numbered, lots)


def unnumbered_outcomes(lines: DataFrame, masters: Masters | StrictLookups, text: bool | Sequence[str] = False,
                        decimal_mark: str = ".", lots: DataFrame | None = None) -> DataFrame:
    """Strict outcomes without sheets and line numbers: for unbounded input, which can't be sorted, and for
    summaries, which needn't be.  ``text`` keeps the landed text of all or some fields as ``raw_*``.  Unlike a numbered import it can't refuse lines whose number is too large for
    the fact table."""
    none = F.lit(None).cast("bigint")
    keep_lots = lots is not None
    outcome = _outcome_before_loading(lines, masters, text, decimal_mark, keep_lots)
    if text:
        outcome = unpacked(outcome, "_text", _raw_fields(text))
    return _with_loading_outcome(outcome.withColumns({"sheet_id": none, "seq_no": none}), lots)
