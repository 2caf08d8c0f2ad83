"""Count files as they land, and domains of any size paired with the variants."""

import datetime as dt

from small_tables import line, write_tables
from stocktally.operators import  strict
from stocktally.operators.suggest import suggest_variants
from stocktally.plans import imports
from stocktally.schemas import FILE_HEADER


def content(desc="ITEM", quantity="5", cost="2.50"):
    """The twelve fields of a line in the order of the strict file."""
    return ["CPD", "10", "10", "", "", desc, "2024-01-31", "1", "1", "", quantity, cost]


def write_files(folder):
    """Two made-up files with the same header names, the second in reverse order."""
    folder.mkdir()
    names = list(FILE_HEADER)
    (folder / "a.csv").write_text("\n".join([";".join(names), ";".join(content('"A; ""B"""')), ";".join(content(" A "))]) + "\n")
    turned = [f" {n.lower()} " for n in reversed(names)]
    (folder / "b.csv").write_text("\n".join([";".join(turned), ";".join(reversed(content("C", cost="7.25")))]) + "\n")
    return str(folder)


def test_values_too_wide_for_the_facts_are_named(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, [line(2, qty="5000000000"), line(3), line(4, cost="2000000000")])
    unfit = imports.unfit_lenient_values(imports.lenient_run(spark, folder)).collect()
    assert sorted((r.line_no, r.column_name, r.value) for r in unfit) == [
        (2, "quantity", "5000000000.000"), (4, "unit_cost", "2000000000.00")]


def test_suggestions_tell_sizes_apart(spark):
    variants = spark.createDataFrame([(1, 1, "CAFE - 500G"), (2, 2, "CAFE - 1KG"), (3, 3, "SAL")],
                                     "product_id int, variant_id int, short_description string")
    products = spark.createDataFrame([(1, None)], "product_id int, description string")
    lines = spark.createDataFrame([(1, "Café - 500g"), (2, "cafe – 1KG"), (3, "SAL - wet box"), (4, "CAFE - 2KG"), (5, None)],
                                  "line_uid bigint, description string")
    found = {r.line_uid: r.suggested_variant_id for r in suggest_variants(lines, variants, products).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: None, 5: None}
