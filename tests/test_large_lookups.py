"""How lines meet master data and sheets that are too many to be taken for small."""

import pytest
from pyspark.sql import functions as F

from small_tables import line, write_tables
from stocktally.operators import joins
from stocktally.operators.numbering import number_sheets_and_lines
from stocktally.plans import imports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark, monkeypatch):
    """Sizes are judged as if every table were large."""
    monkeypatch.setattr(joins, "_is_small", lambda df, max_rows: False)


@pytest.mark.parametrize("job, cost", [(imports.quarantine_rejected_lines, None), (imports.rejected_report_strict, None),
                                       (imports.cost_change_report_strict, "new_cost"),
                                       (imports.cost_change_report_lenient, "unit_cost")])
def test_lines_are_shuffled_once_and_not_sorted(spark, tmp_path, no_small_tables, job, cost):
    write_tables(spark, str(tmp_path), [line(2), line(3, cost=None), line(4, pc="30", vc="31", cost="0"), line(5, company="x")])
    found = job(spark, str(tmp_path))
    assert plan(found).count("ShuffledHashJoin") == 1  # items and their policy costs come together
    if cost:  # the policy of item 10, and 1 for item 31, which has a policy without a positive cost
        assert {r.line_no: float(r[cost]) for r in found.collect()} == {3: 10 if job is imports.cost_change_report_strict else 30, 4: 1}
    else:
        assert [r.line_no for r in found.collect()] == [5]


def test_many_sheets_are_sent_to_the_lines(spark):
    n, key = 120_000, "spark.sql.autoBroadcastJoinThreshold"
    rows = spark.range(n).select(F.lit(1).alias("company_id"), F.col("id").alias("location_id"),
                                 F.lit("2024-01-31").cast("date").alias("count_date"), F.col("id").alias("line_uid"))
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        numbered = number_sheets_and_lines(rows, F.lit(True), line_order=["line_uid"])
        lookup = next(row for row in plan(numbered).splitlines() if "Join" in row)  # the last step comes first
        assert "BroadcastHashJoin" in lookup, lookup
        assert numbered.where("sheet_id = location_id + 1 and seq_no = sheet_id").count() == n
    finally:
        spark.conf.set(key, before)


def test_landed_text_is_shuffled_as_one_value(spark, tmp_path, no_small_tables):
    texts = dict(desc='say "A;B"\\ \n\té', lot="", ec=None, bc=" NULL ")
    write_tables(spark, str(tmp_path), [line(1, company="x", **texts), line(2)])
    found = imports.quarantine_rejected_lines(spark, str(tmp_path))
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    sent = steps[next(i for i, step in enumerate(steps) if "Join LeftOuter" in step) + 1]  # the lines, before their items
    assert "_text#" in sent and "raw_" not in sent, sent
    row = found.first()
    assert (row.description, row.lot, row.external_code, row.barcode) == (texts["desc"], "", None, " NULL ")


def test_lines_with_a_cost_are_not_looked_up_for_the_cost_report(spark, tmp_path, no_small_tables):
    write_tables(spark, str(tmp_path), [line(n, cost=cost) for n, cost in enumerate(["2.50", "0", None, "-9.99", "R$ 3", "x"], 1)])
    found = imports.cost_change_report_strict(spark, str(tmp_path))
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scanned = next(i for i, step in enumerate(steps) if "unit_cost" in step and "Relation" in step)
    assert any("Filter" in step and "unit_cost" in step for step in steps[scanned - 3:scanned]), steps[scanned - 3:scanned]
    assert {row.line_no for row in found.collect()} == {
        row.line_no for row in imports.cost_change_report_of(imports.strict_outcomes(spark, str(tmp_path), text=True)).collect()}


def test_lots_are_looked_up_without_sorting_the_lines(spark, tmp_path, no_small_tables):
    write_tables(spark, str(tmp_path), [line(1), line(2, pc="20", vc="20", lot="L1")])
    found = imports.import_counts_with_lots(spark, str(tmp_path))
    assert plan(found).count("ShuffledHashJoin") == 2  # items and lots
