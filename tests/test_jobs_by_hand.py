"""Jobs over a few hand-made lines whose results can be told by reading the rules."""

import datetime as dt
from decimal import Decimal as D

import pytest

from small_tables import line, write_tables
from stocktally import schemas as S
from stocktally.operators.suggest import unusual_counts
from stocktally.plans import  costs, imports, quality, resolution, sheets

LINES = [
    line(2), line(3, mode="CPE", ec="500030"), line(4, mode="CBA", bc="7890000000030"), line(5, mode="CBA", bc="17890000000031"),
    line(6, mode="CCO", pc="ab-1", vc="AB-1"), line(7, mode="CCO", pc="AB-2", vc="AB-2"), line(8, pc="30", vc="10"),
    line(9, pc="x", vc=None), line(10, company="9", location="4", qty="0", date="2024-02-30", lot="L1"),
    line(11, location="2", cost=None), line(12, location="3"), line(13, pc="20", vc="20"), line(14, pc="30", vc="31", cost="0"),
    line(15, qty="900"),
]
DAY = dt.date(2024, 1, 1)
FACTS = [  # sheet, line, product, variant, company, location, day, lot, quantity, cost
    (7, 1, 10, 10, 1, 1, DAY, None, D("5"), D("0")), (7, 2, 20, 20, 1, 2, DAY, None, D("5"), D("3")),
    (7, 3, 20, 20, 1, 2, DAY, "L9", D("5"), D("3")), (7, 4, 10, 10, 1, 1, DAY, "L1", D("5"), D("3")),
    (7, 5, 30, 30, 1, 1, DAY, None, D("5"), None), (7, 6, 30, 30, 1, 99, DAY, None, D("5"), D("3")),
    (7, 7, 30, 31, 1, 1, DAY, None, D("5"), D("-1")), (8, 1, 10, 10, 1, 1, DAY, None, D("6"), D("3")),
    (8, 2, 10, 10, 1, 1, DAY, None, D("4"), D("3")), (9, 1, 10, 10, 1, 1, dt.date(2023, 1, 1), None, D("5"), D("3")),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    write_tables(spark, folder, LINES)
    spark.createDataFrame(FACTS, "sheet_id bigint, line_no bigint, product_id bigint, variant_id bigint, company_id bigint, "
                          "location_id bigint, count_date date, lot_id string, quantity decimal(12,3), unit_cost decimal(15,6)"
                          ).coalesce(1).write.parquet(f"{folder}/stock_counts.parquet")
    return folder


def by_line(df, *columns):
    found = {r["line_no"]: tuple(r[c] for c in columns) for r in df.collect()}
    return {k: v[0] if len(columns) == 1 else v for k, v in found.items()}


def test_lookups_by_mode(spark, tables):
    assert by_line(resolution.resolve_direct_ids(spark, tables), "variant_id") == {2: 10, 8: None, 10: 10, 11: 10, 12: 10, 13: 20,
                                                                                    14: 31, 15: 10}
    assert by_line(resolution.resolve_external_ids(spark, tables), "variant_id") == {3: 30}
    assert by_line(resolution.resolve_barcodes(spark, tables), "variant_id", "source") == {4: (30, "unit"), 5: (31, "case")}
    assert by_line(resolution.resolve_legacy_codes(spark, tables), "variant_id") == {6: 10, 7: None}


def test_companies_and_locations(spark, tables):
    exact = by_line(resolution.resolve_company_location_strict(spark, tables), "company_id", "location_id")
    assert (exact[2], exact[10], exact[11], exact[12]) == ((1, 1), (None, None), (1, 2), (1, None))
    loose = by_line(resolution.resolve_company_location_lenient(spark, tables), "company_id", "location_id")
    assert (loose[2], loose[10], loose[11], loose[12]) == ((1, 1), (None, None), (1, 2), (1, 3))


def test_products_of_both_rule_sets(spark, tables):
    exact = by_line(resolution.resolve_products_strict(spark, tables), "found")
    assert exact == {2: True, 3: True, 4: True, 5: True, 6: True, 7: False, 8: False, 11: True, 13: True, 14: True, 15: True}
    loose = by_line(resolution.resolve_products_lenient(spark, tables), "variant_id")
    assert (loose[7], loose[8], loose[6], loose[10]) == (99, None, None, 10)  # codes keep their case and need no target
    assert {r.match_mode: r.mapped for r in resolution.mapping_counts(spark, tables).collect()} == {
        "CPD": 7, "CPE": 1, "CBA": 2, "CCO": 1}


def test_reports(spark, tables):
    both = by_line(imports.export_import_reports(spark, tables), "report", "new_cost")
    assert both == {**{n: ("rejected", None) for n in (7, 8, 9, 10, 12, 13)}, 11: ("cost_change", D("10")), 14: ("cost_change", D("1"))}
    rejected = by_line(imports.rejected_report_lenient(spark, tables), "note")
    assert set(rejected) == {6, 8, 9, 10} and rejected[8] == S.LENIENT_NOT_FOUND[1]
    assert by_line(imports.cost_change_report_lenient(spark, tables), "unit_cost") == {11: D("30"), 14: D("1")}


def test_cost_fills(spark, tables):
    exact = {(r.sheet_id, r.line_no): r.unit_cost for r in costs.fill_cost_strict(spark, tables).collect()}
    assert (exact[7, 1], exact[7, 2], exact[7, 5], exact[7, 7]) == (D("10"), D("3"), D("1"), D("1"))
    loose = {(r.sheet_id, r.line_no): r.unit_cost for r in costs.fill_cost_lenient(spark, tables).collect()}
    assert (loose[7, 1], loose[7, 2], loose[7, 5], loose[7, 7]) == (D("30"), D("3"), None, D("1"))


def test_renumbered_facts(spark, tables):
    new = {(r.sheet_id, r.line_no): (r.new_sheet_id, r.new_line_no) for r in sheets.number_lines_strict(spark, tables).collect()}
    assert new == {(9, 1): (1, 1), (7, 1): (2, 2), (7, 4): (2, 3), (7, 5): (2, 4), (7, 7): (2, 5), (8, 1): (2, 6), (8, 2): (2, 7),
                   (7, 2): (3, 8), (7, 3): (3, 9), (7, 6): (4, 10)}


def test_only_earlier_counts_make_a_quantity_unusual(spark, tables):
    assert by_line(quality.flag_unusual_counts(spark, tables), "reason") == {15: "above usual range"}
    schema = ("file_name string, line_no int, received_ts timestamp, line_uid bigint, product_id int, variant_id int, company_id int, "
              "location_id int, count_date date, quantity decimal(12,3)")
    new = spark.createDataFrame([("a", 1, None, 1, 10, 10, 1, 1, DAY, D("900")),
                                 ("a", 2, None, 2, 10, 10, 1, 1, DAY + dt.timedelta(1), D("900"))], schema)
    loaded = spark.read.parquet(f"{tables}/stock_counts.parquet")
    assert by_line(unusual_counts(new, loaded), "history_lines") == {2: 5}  # that day's and later counts don't judge line 1
