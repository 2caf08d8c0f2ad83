"""A tiny, hand-made set of tables (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

COUNT_LINES_DDL = ("file_name string, line_no bigint, received_ts timestamp, match_mode string, product_code string, "
                   "variant_code string, external_code string, barcode string, description string, count_date string, "
                   "company string, location string, lot string, quantity string, unit_cost string")

TS = dt.datetime(2024, 2, 1, 8, 0, 0)
FILE = "cnt_e01_20240131_0000001.csv"


def line(n, mode="CPD", pc="10", vc="10", ec=None, bc=None, desc="ITEM", date="2024-01-31", company="1",
         location="1", lot=None, qty="5", cost="2.50", file=FILE, ts=TS):
    return (file, n, ts, mode, pc, vc, ec, bc, desc, date, company, location, lot, qty, cost)


def write_tables(spark, folder: str, lines: list[tuple]) -> None:
    def save(name, rows, ddl):
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    save("count_lines", lines, COUNT_LINES_DDL)
    save("companies", [(1, "ACME"), (2, "BETA")], "company_id bigint, legal_name string")
    save("locations", [(1, 1, "OWNED BY 1"), (2, None, "SHARED"), (3, 0, "OWNER ZERO"), (4, 2, "OWNED BY 2")],
         "location_id bigint, owner_company_id bigint, location_name string")
    save("variants", [
        (10, 10, "", 500010, 7890000000010, "ITEM TEN", "F", "F"),
        (20, 20, "", 500020, 7890000000020, "ITEM TWENTY", "T", "F"),   # lot-controlled
        (30, 30, "", 500030, 7890000000030, "ITEM THIRTY", "F", "T"),   # inactive
        (30, 31, "REFIL", 500030, None, "ITEM THIRTY", "F", "F"),       # repeats external id 500030
    ], "product_id bigint, variant_id bigint, sub_description string, external_id bigint, barcode bigint, "
       "short_description string, lot_flag string, inactive_flag string")
    save("case_barcodes", [(30, 31, 17890000000031), (10, 10, 7890000000030)],
         "product_id bigint, variant_id bigint, barcode bigint")
    save("legacy_products", [("AB-1", 10, 10, "T"), ("AB-2", 99, 99, "T"), ("AB-3", 10, 10, "F")],
         "legacy_code string, new_product_id bigint, new_variant_id bigint, convert_flag string")
    save("price_policy", [
        (10, 10, 1, Decimal("40"), Decimal("10"), Decimal("30"), Decimal("20")),
        (10, 10, 1, Decimal("41"), Decimal("11"), Decimal("31"), Decimal("21")),  # repeated key: larger tuple
        (30, 31, 1, Decimal("0"), Decimal("0"), Decimal("0"), Decimal("0")),
    ], "product_id bigint, variant_id bigint, company_id bigint, replacement_cost decimal(15,6), "
       "managerial_cost decimal(15,7), invoice_cost decimal(18,7), last_purchase_cost decimal(31,7)")
    save("lots", [(20, 20, "L1")], "product_id bigint, variant_id bigint, lot_id string")
    save("products", [(10, "ITEM TEN"), (20, "ITEM TWENTY"), (30, "ITEM THIRTY"), (40, "NO VARIANT")],
         "product_id bigint, description string")
