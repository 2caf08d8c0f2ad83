"""Both rule sets on hand-made lines, including every case where the two disagree."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from small_tables import line, write_tables
from stocktally.plans import imports


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("rules"))
    lines = [
        line(2),                                        # clean CPD line, own cost
        line(3, mode="cpd"),                            # lower-case mode
        line(4, company="E1"),                          # letter in the company
        line(5, qty="12,5"),                            # decimal comma
        line(6, cost="-1.50"),                          # negative cost
        line(7, cost="1.239"),                          # three decimals of cost
        line(8, date="2024/01/31"),                     # slashes
        line(9, date="2024-01-31 10:00:00"),            # with a time
        line(10, location="3"),                         # location owned by 0
        line(11, mode="CCO", pc="AB-2", vc="AB-2"),     # crosswalk to a missing variant
        line(12, lot="L1"),                             # lot given
        line(13, pc="20", vc="20"),                     # lot-controlled variant
        line(14, cost=None),                            # no cost: managerial from the policy
        line(15, company="9"),                          # unknown company
        line(16, mode="CBA", pc=None, vc=None, bc="0007890000000030"),  # unit and case barcode, leading zeros
        line(17, mode="CPE", pc=None, vc=None, ec="500030", cost="0"),  # repeated external id; zero cost
        line(18, mode="XXX"),                           # unknown mode
        line(19, qty="0.0009"),                         # below the minimum
        line(20, pc="10", vc="10", cost=None, company="2", location="2"),  # no policy row: cost 1
        line(20, pc="10", vc="10", cost=None, company="2", location="2"),  # identical copy
    ]
    write_tables(spark, path, lines)
    return path


def _by_line(df):
    rows = {}
    for r in df.collect():
        rows.setdefault(r["line_no"], []).append(r)
    return rows


def test_strict_outcomes(spark, folder):
    rows = _by_line(imports.import_counts_strict(spark, folder))
    ok = rows[2][0]
    assert (ok.status, ok.step_name, ok.error_description) == ("Success", "Table output", None)
    assert ok.unit_cost == Decimal("2.5") and ok.quantity == Decimal("5")
    assert rows[3][0].status == "Success"                              # mode is upper-cased
    assert rows[4][0].step_name == "Data validator 1"
    assert rows[4][0].error_description == "Dado em Empresa invalido"
    assert rows[5][0].quantity == Decimal("125")                       # comma dropped
    assert rows[6][0].cost_note == "Produto sem custo, assumiu o custo do cadastro"
    assert rows[6][0].unit_cost == Decimal("10")                       # managerial of the smaller policy row
    assert rows[7][0].unit_cost == Decimal("1.239")
    assert rows[8][0].error_description == "Dado em Data_Balanco invalido"
    assert rows[9][0].status == "Success"
    assert rows[10][0].error_description == "Dado em Local_Estoque invalido"
    assert (rows[11][0].step_name, rows[11][0].error_description) == ("Filter produto", "Produto não localizado")
    assert rows[12][0].error_description == "Rotina de importacao nao esta preparada para aceitar lotes"
    assert rows[13][0].step_name == "Filter controla lote"
    assert rows[13][0].cost_note is None and rows[13][0].unit_cost is None
    assert rows[15][0].error_description == "Dado em Empresa invalido|Dado em Local_Estoque invalido"
    assert (rows[16][0].product_id, rows[16][0].variant_id) == (30, 30)   # unit barcode wins
    cpe = rows[17][0]
    assert (cpe.product_id, cpe.variant_id) == (30, 30)                  # lowest pair wins
    assert cpe.cost_note == "Produto sem custo, assumiu R$ 1.00" and cpe.unit_cost == Decimal("1")
    assert rows[18][0].error_description == "Dado em Condicao invalido"
    assert rows[19][0].error_description == "Dado em Quantidade invalido"
    copies = rows[20]
    assert len(copies) == 2 and {r.status for r in copies} == {"Success"}
    assert len({r.seq_no for r in copies}) == 2
    assert {r.unit_cost for r in copies} == {Decimal("1")}


def test_strict_numbering(spark, folder):
    facts = imports.load_counts_strict(spark, folder).collect()
    assert sorted(r.line_no for r in facts) == list(range(1, len(facts) + 1))
    sheets = {}
    for r in facts:
        sheets.setdefault(r.sheet_id, set()).add((r.company_id, r.location_id, r.count_date))
    assert all(len(v) == 1 for v in sheets.values())
    assert sorted(sheets) == list(range(1, len(sheets) + 1))


def test_lenient_outcomes(spark, folder):
    rows = _by_line(imports.import_counts_lenient(spark, folder))
    assert rows[3][0].status == "Error" and rows[3][0].error_description == "Produto não localizado"
    assert rows[3][0].step_name == "atualizar_mapeamentos"
    assert rows[4][0].company_id == 1 and rows[4][0].status is None  # 'E1' is company 1
    assert rows[5][0].quantity == Decimal("12.5")
    assert rows[6][0].unit_cost == Decimal("30")                       # invoice first
    assert rows[6][0].cost_note == "Custo alterado para o custo do produto no sistema."
    assert rows[7][0].unit_cost == Decimal("1.23")
    assert rows[8][0].status is None                                  # slashes accepted
    assert rows[9][0].error_description == "Data inválida!"            # a time is rejected
    assert rows[10][0].location_id == 3 and rows[10][0].status is None  # owner 0 is shared
    assert rows[11][0].variant_id == 99 and rows[11][0].status is None  # target not checked
    assert rows[11][0].mapping_note == "Mapeado via CCO - Prod: AB-2, Deriv: AB-2"
    assert rows[12][0].status is None and rows[13][0].status is None  # lots are not checked
    assert rows[20][0].unit_cost is None and rows[20][0].cost_note is None  # no policy row: left alone
    assert rows[2][0].mapping_note == "Mapeado via CPD - IDs diretos - Validação OK"
    err = rows[15][0]
    assert err.error_description == "Empresa não existe no sistema!|Local de estoque não existe no sistema para a empresa!"
    assert err.step_name == ""
    seqs = sorted(r.seq_no for rs in rows.values() for r in rs)
    assert seqs == list(range(1, len(seqs) + 1))


def test_lenient_facts_drop_lots_and_keep_gaps(spark, folder):
    facts = imports.load_counts_lenient(spark, folder).collect()
    assert all(r.lot_id is None and r.user_id == 2 and r.sheet_id == 1 for r in facts)
    assert all(r.description == "ORIGINÁRIO DE CONVERSAO PY" for r in facts)
    assert len({r.line_no for r in facts}) == len(facts)


def test_profile_disagreements(spark, folder):
    rows = _by_line(imports.profile_disagreements(spark, folder))
    assert rows[5][0].differs == ["quantity"]
    assert rows[6][0].differs == ["unit_cost"]
    assert rows[8][0].strict_status == "Error" and rows[8][0].lenient_status is None
    assert 2 not in rows


def test_status_line(spark, folder):
    row = imports.import_status_line(spark, folder).collect()[0]
    assert row.total == 20
    parts = row.line.split("   /   ")
    assert [p.split(" ")[0] for p in parts] == ["Error", "Success"]
    assert sum(int(p.split(" ")[1]) for p in parts) == 20


def test_unloadable_policy_cost(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, [line(2, cost=None)])
    big = spark.createDataFrame(
        [(10, 10, 1, Decimal("0"), Decimal("0"), Decimal("0"), Decimal("1000000000000"))],
        "product_id bigint, variant_id bigint, company_id bigint, replacement_cost decimal(15,6), "
        "managerial_cost decimal(15,7), invoice_cost decimal(18,7), last_purchase_cost decimal(31,7)")
    big.write.mode("overwrite").parquet(f"{folder}/price_policy.parquet")
    refused = imports.unloadable_rows(spark, folder).collect()
    assert [(r.failed_column, r.step_name) for r in refused] == [("unit_cost", "Table output")]
    out = imports.import_counts_strict(spark, folder).collect()[0]
    assert out.status == "Error" and out.seq_no == 1 and out.unit_cost is None
    assert imports.cost_change_report_strict(spark, folder).count() == 0
