"""That imports neither store more than their results need nor make code that the JVM refuses to compile."""

import re

from small_tables import line, write_tables
from stocktally.operators import lenient, strict
from stocktally.plans import imports
from stocktally.sources.tables import Masters, read_count_lines

COMPILED_BYTES = 8000  # the JVM only interprets longer methods, which takes several times as long


def stored_rows(df, label):
    """What the numbering stored for ``df``."""
    return df.sparkSession.read.parquet(*[file for file in df.inputFiles() if f"/{label}-" in file])


def test_lenient_rules_can_be_compiled(spark, tmp_path):
    write_tables(spark, str(tmp_path), [line(1)])
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # else the code is only made while the job runs
    try:
        result = lenient.evaluate(read_count_lines(spark, str(tmp_path)), Masters.load(spark, str(tmp_path)))
        code = spark._jvm.PythonSQLUtils.explainString(
            result.select("line_no", *lenient.OUTCOME_COLUMNS)._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set(key, before)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < COMPILED_BYTES, sizes


def test_strict_facts_are_numbered_without_rejected_lines(spark, tmp_path):
    lines = [line(1, company="x"), line(2), line(3, pc="77", vc="77"), line(4, cost=None), line(5, pc="20", vc="20")]
    write_tables(spark, str(tmp_path), lines)
    facts = imports.load_counts_strict(spark, str(tmp_path))
    assert {row.line_no for row in stored_rows(facts, "strict-import").collect()} == {2, 4}
    whole = imports.strict_facts(imports.strict_run(spark, str(tmp_path)))
    assert sorted(facts.collect(), key=str) == sorted(whole.collect(), key=str)


def test_lenient_facts_are_numbered_without_notes(spark, tmp_path):
    write_tables(spark, str(tmp_path), [line(1, company="x"), line(2), line(3, cost=None)])
    facts = imports.load_counts_lenient(spark, str(tmp_path))
    assert not {"mapping_note", "error_description", "errors"} & set(stored_rows(facts, "lenient-import").columns)
    assert [row.line_no for row in facts.orderBy("line_no").collect()] == [2, 3]


def test_profiles_are_compared_without_text_that_no_rule_reads(spark, tmp_path, monkeypatch):
    write_tables(spark, str(tmp_path), [line(1, lot="L1"), line(2)])
    pack, sent = strict.packed, []
    monkeypatch.setattr(strict, "packed", lambda columns: sent.extend(columns) or pack(columns))
    assert [row.line_no for row in imports.profile_disagreements(spark, str(tmp_path)).collect()] == [1]
    assert sent and not {"raw_description", "raw_lot"} & set(sent)
