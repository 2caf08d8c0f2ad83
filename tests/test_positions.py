"""Positions, double counts, decimal marks and open codes on a few hand-made lines, and complete migrations."""

import datetime as dt
from decimal import Decimal as D

import pytest

from compare import assert_same_bag, data_dir, duckdb_rows
from small_tables import TS, line, write_tables
from stocktally.operators.position import latest_position, position_changes
from stocktally.plans import position
from stocktally.sources.tables import Masters
from stocktally.streaming.imports import run_stream_import

LATER = TS + dt.timedelta(days=3)
FACTS = "company_id int, location_id int, product_id int, variant_id int, count_date date, quantity decimal(12,3), unit_cost decimal(15,6)"
POLICY = ("product_id int, variant_id int, company_id int, replacement_cost decimal(15,6), managerial_cost decimal(15,7), "
          "invoice_cost decimal(18,7), last_purchase_cost decimal(31,7)")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_position_matches_sql(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in position.latest_stock_position(spark, folder).collect()]
    assert_same_bag(rows, duckdb_rows(folder, position.LATEST_STOCK_POSITION_SQL))


def test_position_takes_the_last_day_and_fills_costs_exactly(spark):
    old, new = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    facts = spark.createDataFrame([
        (1, 1, 10, 10, old, D("99"), D("9")), (1, 1, 10, 10, new, D("2.001"), D("3.000001")),
        (1, 1, 10, 10, new, D("1.5"), None), (1, 1, 10, 10, new, None, D("5")), (1, 1, 20, 20, new, D("4"), D("0"))], FACTS)
    policy = spark.createDataFrame([(10, 10, 1, None, None, None, D("1000000000000.1234567"))], POLICY)
    found = {r.product_id: (r.count_date, r.lines, r.quantity, r.value) for r in latest_position(facts, policy).collect()}
    assert found == {10: (new, 3, D("3.501"), D("2.001") * D("3.000001") + D("1.5") * D("1000000000000.123456")),
                     20: (new, 1, D("4"), D("4"))}


def test_changes_between_positions(spark):
    day = dt.date(2024, 1, 1)
    schema = "company_id int, location_id int, product_id int, variant_id int, count_date date, quantity int, value int"
    old = spark.createDataFrame([(1, 1, 1, 1, day, 5, 5), (1, 1, 2, 2, day, 5, 5), (1, 1, 3, 3, day, 5, 5)], schema)
    new = spark.createDataFrame([(1, 1, 1, 1, day, 5, 5), (1, 1, 2, 2, day, 5, 6), (1, 1, 4, 4, day, 5, 5)], schema)
    found = {r.product_id: (r.change, r.old_value, r.new_value) for r in position_changes(old, new).collect()}
    assert found == {2: ("changed", 5, 6), 3: ("removed", 5, None), 4: ("added", None, 5)}


def test_double_counts_of_landings_and_copies(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, [
        line(2, qty="5"), line(3, qty="7"), line(2, qty="6", ts=LATER), line(3, qty="bad", ts=LATER),  # landed again
        line(2, pc="30", vc="31", qty="2", file="b.csv"), line(2, pc="30", vc="31", qty="2", file="b.csv"),  # a copy
        line(2, pc="30", vc="30", qty="1", file="c.csv"), line(3, pc="30", vc="30", qty="1", file="c.csv")])
    found = {r.variant_id: tuple(r)[5:] for r in position.double_counted_stock(spark, folder).collect()}
    assert found == {10: (3, 1, D("18"), D("6")), 31: (2, 1, D("4"), D("2"))}


def test_decimal_marks(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, [line(2, qty="12,5", cost="2"), line(3, qty="1.234,56", cost="1"), line(4, qty="12.5", cost="1"),
                                 line(5, qty=None)])
    row = position.compare_decimal_marks(spark, folder).first()
    assert (row.lines, row.comma_lines, row.loaded_point, row.loaded_comma) == (4, 2, 3, 3)
    assert (row.quantity_point, row.quantity_comma) == (D("125") + D("1.234") + D("12.5"), D("12.5") + D("1234.56") + D("125"))
    assert row.value_comma == D("25") + D("1234.56") + D("125")


def test_open_codes(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, [
        line(2, pc="0077", vc="7", desc="b"), line(3, pc="77", vc="007", desc="a"), line(4, pc="77", vc="7", desc=None, file="x.csv"),
        line(5, mode="CBA", bc="000", desc=None), line(6, mode="CCO", pc="07", vc="7"), line(7)])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in position.unresolved_codes(spark, folder).collect()}
    assert found == {("CPD", "77", "7"): (3, 2, D("15"), "A"), ("CBA", "0", ""): (1, 1, D("5"), None),
                     ("CCO", "07", "7"): (1, 1, D("5"), "ITEM")}


def test_stream_of_landings_in_any_order_with_a_stop(spark, tmp_path):
    tables, landed, out = str(tmp_path / "tables"), tmp_path / "landed", str(tmp_path / "out")
    batches = [[line(2, ts=LATER, qty="8"), line(3, ts=LATER, qty="bad")], [line(2, qty="5"), line(3, qty="7")],
               [line(2, file="b.csv", qty="1"), line(2, file="b.csv", qty="1")]]
    write_tables(spark, tables, [row for rows in batches for row in rows])
    masters = Masters.load(spark, tables)
    schema = spark.read.parquet(f"{tables}/count_lines.parquet").schema
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(landed))
        if number == 1:
            continue  # two landings are waiting when the stream comes back
        query, handler = run_stream_import(spark, str(landed), masters, out, str(tmp_path / "ckpt"), max_files_per_trigger=1)
        query.awaitTermination()
    audit = handler.audit(spark).collect()
    assert len(audit) == 6 and len({r.batch_id for r in audit}) == 3
    numbered = [(r.sheet_id, r.seq_no) for r in audit if r.seq_no is not None]
    assert len(numbered) == len(set(numbered)) == 5 == handler.facts(spark).count()
    current = sorted((r.file_name, r.line_no, r.quantity) for r in handler.current_counts(spark).collect())
    assert current == [("b.csv", 2, D("1")), (line(2)[0], 2, D("8"))]
