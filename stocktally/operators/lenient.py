"""The lenient import rules: every stage runs on every line and errors accumulate.

Values are not trimmed (missing markers become ''), modes match only their exact
upper-case spelling, keys keep their digits, shared locations (owner null or 0)
qualify for any company, numbers take a decimal comma or point, and dates need
ten characters with '/' read as '-'.  A line is rejected ('Error') when its
product, company, location, quantity or date fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import blank_to_null, key_digits, lenient_clean, lenient_date, lenient_decimal
from stocktally.functions.text import packed, unpacked
from stocktally.operators.costing import costs_by_item, fill_cost_lenient, lenient_policy_choice
from stocktally.operators.joins import guarded_left_join, lookup_side
from stocktally.operators.numbering import sequence
from stocktally.operators.resolve import (INDEX_KEYS, key_sources, probe_keys, product_key_index,
                                          resolve_company_location_lenient)
from stocktally.sources.tables import Masters

# The content fields that an outcome depends on.
READ_FIELDS = tuple(c for c in S.CONTENT_FIELDS if c not in ("description", "lot"))
_BLANK_IS_NULL = ("company", "location", "unit_cost")


def _clean(field: str, text: Column) -> Column:
    """A content field as the lenient reader sees it."""
    if field in _BLANK_IS_NULL:
        return F.when(~text.isin(*S.LENIENT_NA_MARKERS), blank_to_null(text))
    return lenient_clean(text)


def clean_fields(lines: DataFrame) -> DataFrame:
    """The twelve content fields as the lenient reader sees them."""
    return lines.select(*[_clean(c, F.col(c)).alias(c) if c in S.CONTENT_FIELDS else F.col(c) for c in lines.columns])


def cleaned_field(c: str) -> Column:
    """One content field as the lenient reader sees it, from the landed ``raw_*`` text."""
    return _clean(c, F.col(f"raw_{c}")).alias(f"c_{c}")


def key_numbers(df: DataFrame) -> DataFrame:
    """Digits-only numbers of the key fields of cleaned lines."""
    return df.select(
        *S.LINE_ID,
        key_digits("company").alias("company_id"), key_digits("location").alias("location_id"),
        key_digits("product_code").alias("product_key"), key_digits("variant_code").alias("variant_key"),
        key_digits("external_code").alias("external_key"), key_digits("barcode").alias("barcode_key"))


def _c(c: str) -> Column:
    return F.col(f"c_{c}")


def mapping_note() -> Column:
    mode = _c("match_mode")
    found = F.col("_variant_id").isNotNull()
    return (F.when(mode == "CPD", F.when(found, F.lit(S.NOTE_CPD_OK)).otherwise(F.lit(S.NOTE_CPD_MISS)))
            .when(found & (mode == "CPE"), F.concat(F.lit(S.NOTE_CPE), _c("external_code")))
            .when(found & (mode == "CBA"), F.concat(F.lit(S.NOTE_CBA), _c("barcode")))
            .when(found & (mode == "CCO"), F.concat(F.lit(S.NOTE_CCO_PRODUCT), _c("product_code"),
                                                    F.lit(S.NOTE_CCO_VARIANT), _c("variant_code"))))


# What the outcome of a line depends on besides its text.
FOUND_COLUMNS = ("_product_id", "_variant_id", "company_id", "location_id", "_qty", "_date", "_cost_final", "cost_note")


def with_items(lines: DataFrame, masters: Masters, carry: Sequence[str] = ()) -> DataFrame:
    """Lines with their text as ``raw_*`` and cleaned as ``c_*``, their parsed values, the ids found for them and the
    filled cost.  Columns named in ``carry`` stay as they are; content fields that no rule reads may be missing."""
    fields = [c for c in S.CONTENT_FIELDS if c in lines.columns]
    df = lines.select(*S.LINE_ID, "line_uid", *carry, *[F.col(c).alias(f"raw_{c}") for c in fields],
                      *[_clean(c, F.col(c)).alias(f"c_{c}") for c in fields])
    # values are read before the lines are shuffled to their items, so that cleaned fields nobody shows stay behind
    df = resolve_company_location_lenient(df, masters.companies, masters.locations,
                                          key_digits(_c("company")), key_digits(_c("location")))
    df = df.withColumns({"_qty": lenient_decimal(_c("quantity"), 3), "_cost": lenient_decimal(_c("unit_cost"), 2),
                         "_date": lenient_date(_c("count_date"))})
    mode, item = _c("match_mode"), ["product_id", "variant_id"]
    index = product_key_index(masters.variants, masters.case_barcodes, masters.legacy_products, check_legacy_targets=False)
    index = index.join(costs_by_item(masters.price_policy, lenient_policy_choice()), item, "left").select(
        *INDEX_KEYS, F.col("product_id").alias("_product_id"), F.col("variant_id").alias("_variant_id"), "_costs")
    keys = probe_keys(mode, key_digits, _c("product_code"), _c("variant_code"), _c("external_code"), _c("barcode"))
    index = lookup_side(index, source=key_sources(masters.variants, masters.case_barcodes, masters.legacy_products))
    df = guarded_left_join(df, index, keys, list(INDEX_KEYS), salt=F.col("line_uid"),
                           active=mode.isin(*S.MATCH_MODES))
    df = df.withColumn("_policy_cost", F.try_element_at("_costs", F.col("company_id").cast("bigint")))
    cost, note = fill_cost_lenient(F.col("_cost"), F.col("_policy_cost").isNotNull(), F.col("_policy_cost"))
    return df.withColumns({"_cost_final": cost.try_cast(S.LENIENT_COST), "cost_note": note}).drop("_costs", "_policy_cost")


def judged(df: DataFrame) -> DataFrame:
    """Adds notes, status, step and errors to lines that have ``FOUND_COLUMNS`` and their cleaned fields."""
    checks = [
        (F.col("_variant_id").isNotNull(), S.LENIENT_NOT_FOUND),
        (F.col("company_id").isNotNull(), S.LENIENT_COMPANY),
        (F.col("location_id").isNotNull(), S.LENIENT_LOCATION),
        (F.coalesce(F.col("_qty") >= F.lit(S.MIN_QUANTITY).cast("decimal(14,3)"), F.lit(False)),
         S.LENIENT_QUANTITY),
    ]
    piped = F.array_compact(F.array(*[F.when(~ok, F.lit(msg)) for ok, (_, msg) in checks]))
    date_ok = F.col("_date").isNotNull()
    steps = F.array_compact(F.array(*[F.when(~ok, F.lit(step)) for ok, (step, _) in checks],
                                    F.when(~date_ok, F.lit(S.LENIENT_DATE[0]))))
    pipe_text = F.when(F.size(piped) > 0, F.array_join(piped, "|"))
    error = (F.when(~date_ok, F.when(pipe_text.isNotNull(),
                                     F.concat(pipe_text, F.lit(" " + S.LENIENT_DATE[1])))
                    .otherwise(F.lit(S.LENIENT_DATE[1])))
             .otherwise(pipe_text))
    step = F.when(F.size(steps) == 1, F.element_at(steps, 1)).when(F.size(steps) > 1, F.lit(""))
    return df.withColumns({
        "mapping_note": mapping_note(),
        "status": F.when(F.size(steps) > 0, F.lit("Error")), "step_name": step, "error_description": error,
        "errors": F.concat(piped, F.when(~date_ok, F.array(F.lit(S.LENIENT_DATE[1])))
                           .otherwise(F.array().cast("array<string>"))),
        "product_id": F.col("_product_id"), "variant_id": F.col("_variant_id"), "count_date": F.col("_date"),
        "quantity": F.col("_qty"), "unit_cost": F.col("_cost_final")})


def evaluate(lines: DataFrame, masters: Masters, carry: Sequence[str] = ()) -> DataFrame:
    """All lenient stages for every line (no numbering): adds cleaned fields ``c_*``,
    resolved ids, parsed values, filled cost, notes, status, step and errors.  Columns named in
    ``carry`` stay as they are."""
    return judged(with_items(lines, masters, carry))


def _judged_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lines whose text is packed as ``_text``, with the text as ``raw_*`` and those outcomes that ``columns`` names."""
    raw = [f"raw_{c}" for c in S.CONTENT_FIELDS]
    kept = [c for c in df.columns if c not in ("_text", *FOUND_COLUMNS)]
    return judged(unpacked(df, "_text", raw).select("*", *[cleaned_field(c) for c in S.CONTENT_FIELDS])).select(*kept, *raw, *columns)


OUTCOME_COLUMNS = ("status", "step_name", "error_description", "product_id", "variant_id", "company_id",
                   "location_id", "count_date", "quantity", "unit_cost", "mapping_note", "cost_note")


def import_lenient(lines: DataFrame, masters: Masters, sheet_id: int = 1, text: bool = False,
                   columns: Sequence[str] = (*OUTCOME_COLUMNS, "errors")) -> DataFrame:
    """Every line with its lenient outcome; one sheet for the run and ``seq_no`` 1..N
    over all lines ordered by (received_ts, file_name, line_no).  ``text`` keeps the landed text as
    ``raw_*`` for reports and audits; without it the numbering moves and stores outcomes only, or those of them that ``columns`` names.

    With its text, a line moves without notes and errors, which are made from the text once the lines are sorted."""
    if text:
        lines = lines.withColumn("_text", packed(S.CONTENT_FIELDS))
        evaluated = with_items(lines, masters, ["_text"]).select(*S.LINE_ID, "line_uid", "_text", *FOUND_COLUMNS)
    else:
        evaluated = evaluate(lines, masters).select(*S.LINE_ID, "line_uid", *columns)
    numbered = sequence(evaluated, ["received_ts", "file_name", "line_no", "line_uid"], out="seq_no",
                        label="lenient-import",
                        finish=(lambda df: _judged_text(df, columns)) if text else None)
    return numbered.withColumn("sheet_id", F.lit(sheet_id).cast("bigint"))
