"""Validation rules kept as a table, against the messages of the strict stages."""

from collections import Counter

import pytest

from stocktally import schemas as S
from stocktally.operators import rule_tables, strict
from stocktally.operators.rule_tables import RULE_SCHEMA, Rule
from stocktally.plans import quality
from stocktally.sources.tables import Masters, read_count_lines


def test_counts_are_those_of_the_import(spark, odd_dir):
    lines = strict.evaluate(read_count_lines(spark, odd_dir), Masters.load(spark, odd_dir)).select(
        "_e1", "_e2", "_e3", "_step3", "n_match_mode").collect()
    checked, failed, alone = Counter(), Counter(), Counter()
    for row in lines:
        steps = [(S.STEP_KEYS, row._e1)] + ([] if row._e1 else [(S.STEP_RULES, row._e2)])
        steps += [(row._step3, row._e3)] if not row._e1 and not row._e2 else []
        for step, messages in steps:
            checked[step] += 1
            failed.update((step, m) for m in messages)
            alone.update((step, m) for m in messages if len(messages) == 1)
    rows = quality.rule_failures(spark, odd_dir).collect()
    assert len(rows) == 15
    for r in rows:
        key = (r.step_name, r.message)
        assert (r.checked, r.failed, r.failed_alone) == (checked[r.step_name], failed[key], alone[key])


def test_own_rules_in_any_order(spark, odd_dir):
    own = [Rule(2, "own", "CBA", "length", "description", None, "40", "long"), Rule(1, "own", None, "one of", "company", "1,2", None, "other")]
    masters = Masters.load(spark, odd_dir)
    values = strict.read_values(read_count_lines(spark, odd_dir), masters.companies, masters.locations)
    found = [sorted(map(tuple, rule_tables.count_failures(values, spark.createDataFrame(rows, RULE_SCHEMA)).collect()))
             for rows in (own, own[::-1])]
    total = values.count()
    here = values.where("n_company in ('1', '2')")
    cba = here.where("n_match_mode = 'CBA'")
    assert found[0] == found[1] == [
        ("own", "long", cba.count(), cba.where("coalesce(length(n_description) > 40, true)").count(),
         cba.where("coalesce(length(n_description) > 40, true)").count()),
        ("own", "other", total, total - here.count(), total - here.count())]


def test_unknown_kind(spark):
    with pytest.raises(ValueError, match="no kind"):
        rule_tables.condition(Rule(1, "own", None, "prime", "company", None, None, "?"))
