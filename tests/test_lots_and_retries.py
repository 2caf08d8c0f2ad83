"""Imports that keep lots, and second tries of rejected lines, over a few hand-made lines."""

import datetime as dt
from dataclasses import replace

import pytest

from small_tables import line, write_tables
from stocktally import schemas as S
from stocktally.plans import imports
from stocktally.sources.tables import read_count_lines

TWENTY = {"pc": "20", "vc": "20"}  # an item that is kept by lot
LINES = [
    line(2, **TWENTY, lot=" l1 "), line(3, **TWENTY), line(3, **TWENTY), line(4, **TWENTY, lot="x" * 31), line(5, lot="L1"), line(6),
    line(7, lot="null"), line(8, **TWENTY, lot="L2", qty="0"), line(9, mode="CCO", pc="AB-2", vc="AB-2"), line(10, pc="99", vc="99"),
    line(11, pc="98", vc="98"),
]
TS = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    write_tables(spark, folder, LINES)
    return folder


def test_lots_of_lines(spark, tables):
    rows = imports.import_counts_with_lots(spark, tables).collect()
    assert len(rows) == len(LINES)
    assert {r.line_no: (r.status, r.lot_id, r.lot_action) for r in rows} == {
        2: ("Success", "L1", None), 3: ("Success", "GERAL", "create"), 4: ("Error", None, None), 5: ("Success", None, "drop"),
        6: ("Success", None, None), 7: ("Success", None, None), **{n: ("Error", None, None) for n in range(8, 12)}}
    refused = next(r for r in rows if r.line_no == 4)
    assert refused.step_name == S.STEP_OUTPUT and "lot_id" in refused.error_description


@pytest.mark.parametrize("source", ["sf0001", "odd_dir"])
def test_lines_that_load_without_lots_load_the_same_with_them(spark, request, source):
    folder = request.getfixturevalue(source)
    with_lots = imports.import_counts_with_lots(spark, folder)
    columns = with_lots.columns[:-2]
    plain = imports.import_counts_strict(spark, folder).where("status = 'Success'").select(*columns)
    assert plain.exceptAll(with_lots.select(*columns)).isEmpty()
    assert with_lots.count() == read_count_lines(spark, folder).count()
