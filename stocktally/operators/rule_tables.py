"""Validation rules kept as data, and how often each of them is broken.

A rule is a row: the stage and step it belongs to, the match mode it holds for (null: all), its kind, the field
it looks at, its bounds and the message for lines that break it.  Users can read a table of such rows, add their
own and check lines against it; the strict import's first three stages are such rows too.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally import schemas as S
from stocktally.functions import failed_messages, is_digits

RULE_SCHEMA = ("stage int, step_name string, match_mode string, kind string, field string, low string, high string, "
               "message string")
MOST_RULES = 1000


class Rule(NamedTuple):
    stage: int
    step_name: str
    match_mode: str | None
    kind: str
    field: str
    low: str | None
    high: str | None
    message: str


STRICT_RULES = (
    Rule(1, S.STEP_KEYS, None, "digits", "company", None, None, S.MSG_COMPANY),
    Rule(1, S.STEP_KEYS, None, "digits", "location", None, None, S.MSG_LOCATION),
    Rule(2, S.STEP_RULES, None, "one of", "match_mode", ",".join(S.MATCH_MODES), None, S.MSG_MODE),
    Rule(2, S.STEP_RULES, None, "present", "company_id", None, None, S.MSG_COMPANY),
    Rule(2, S.STEP_RULES, None, "range", "cost value", None, S.MAX_COST, S.MSG_COST),
    Rule(2, S.STEP_RULES, None, "range", "quantity value", S.MIN_QUANTITY, S.MAX_QUANTITY, S.MSG_QUANTITY),
    Rule(2, S.STEP_RULES, None, "present", "location_id", None, None, S.MSG_LOCATION),
    Rule(2, S.STEP_RULES, None, "present", "date value", None, None, S.MSG_DATE),
    Rule(2, S.STEP_RULES, None, "absent", "lot", None, None, S.MSG_LOT_GIVEN),
    Rule(3, S.STEP_CODES["CPD"], "CPD", "digits", "product_code", None, None, S.MSG_PRODUCT_CODE),
    Rule(3, S.STEP_CODES["CPD"], "CPD", "digits", "variant_code", None, None, S.MSG_VARIANT_CODE),
    Rule(3, S.STEP_CODES["CPE"], "CPE", "digits", "external_code", None, None, S.MSG_EXTERNAL_CODE),
    Rule(3, S.STEP_CODES["CBA"], "CBA", "digits", "barcode", None, None, S.MSG_BARCODE),
    Rule(3, S.STEP_CODES["CCO"], "CCO", "length", "product_code", "1", str(S.MAX_LEGACY_CODE_CHARS), S.MSG_PRODUCT_CODE),
    Rule(3, S.STEP_CODES["CCO"], "CCO", "length", "variant_code", "1", str(S.MAX_LEGACY_CODE_CHARS), S.MSG_VARIANT_CODE),
)

# The columns behind the fields of rules: normalised texts, and what was looked up or parsed from them.
FIELDS = {**{c: f"n_{c}" for c in S.CONTENT_FIELDS}, "company_id": "company_id", "location_id": "location_id",
          "quantity value": "_qty", "cost value": "_cost", "date value": "_date"}


def condition(rule: Rule) -> Column:
    """Whether a line keeps the rule; null where that is unknown."""
    if rule.field not in FIELDS:
        raise ValueError(f"no field {rule.field!r}; there are {', '.join(FIELDS)}")
    value = F.col(FIELDS[rule.field])

    def within(number: Column) -> Column:
        ok = number.isNotNull()
        if rule.low is not None:
            ok = ok & (number >= F.lit(Decimal(rule.low)))
        return ok if rule.high is None else ok & (number <= F.lit(Decimal(rule.high)))

    kinds = {"digits": lambda: is_digits(value), "present": value.isNotNull, "absent": value.isNull,
             "one of": lambda: value.isin(*(rule.low or "").split(",")), "range": lambda: within(value),
             "length": lambda: within(F.length(value))}
    if rule.kind not in kinds:
        raise ValueError(f"no kind {rule.kind!r}; there are {', '.join(kinds)}")
    return kinds[rule.kind]()


def rule_messages(rules: Iterable[Rule]) -> Column:
    """The messages of the rules that a line breaks, in their order."""
    return failed_messages([(condition(rule), rule.message) for rule in rules])


def strict_rule_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STRICT_RULES, RULE_SCHEMA)


def read_rules(table: DataFrame) -> list[Rule]:
    """The rows of a rule table, of which there may be 1,000."""
    rows = table.select(*Rule._fields).limit(MOST_RULES + 1).collect()
    if len(rows) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    return [Rule(*row) for row in rows]


def count_failures(lines: DataFrame, rule_table: DataFrame) -> DataFrame:
    """(step_name, message, checked, failed, failed_alone) for every rule, from one pass over the lines.

    ``lines`` have the columns of ``FIELDS``.  A stage checks the lines that broke no rule of an earlier one, and a
    rule with a match mode only lines of that mode.  ``failed_alone`` counts lines that break no other rule of the
    step.  What is unknown counts as broken."""
    rules = sorted(read_rules(rule_table), key=lambda rule: rule.stage)
    if not rules:
        return lines.sparkSession.createDataFrame([], "step_name string, message string, checked bigint, failed bigint, failed_alone bigint")
    passed, totals = F.lit(True), []
    for stage in sorted({rule.stage for rule in rules}):
        broken: dict[int, Column] = {}
        for n, rule in enumerate(rules):
            if rule.stage == stage:
                checked = passed if rule.match_mode is None else passed & F.coalesce(F.col(FIELDS["match_mode"]) == rule.match_mode, F.lit(False))
                lines = lines.withColumn(f"_checked{n}", checked)
                lines = lines.withColumn(f"_broken{n}", F.col(f"_checked{n}") & ~F.coalesce(condition(rule), F.lit(False)))
                broken[n] = F.col(f"_broken{n}").cast("int")
        for n in broken:
            of_step = [b for k, b in broken.items() if rules[k].step_name == rules[n].step_name]
            alone = F.col(f"_broken{n}") & (sum(of_step[1:], of_step[0]) == 1)
            totals.append(F.struct(F.lit(rules[n].step_name).alias("step_name"), F.lit(rules[n].message).alias("message"),
                                   F.count_if(F.col(f"_checked{n}")).alias("checked"),
                                   F.count_if(F.col(f"_broken{n}")).alias("failed"), F.count_if(alone).alias("failed_alone")))
        lines = lines.withColumn(f"_passed{stage}", passed & (sum(broken.values(), F.lit(0)) == 0))
        passed = F.col(f"_passed{stage}")
    return lines.agg(F.array(*totals).alias("rules")).select(F.inline("rules"))
