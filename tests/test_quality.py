"""Data-quality and profiling jobs against brute-force versions computed with pandas."""

import os

import pandas as pd
import pytest

from stocktally.plans import quality, sheets
from stocktally.schemas import CONTENT_FIELDS


@pytest.fixture(scope="module")
def lines_pd(odd_dir):
    return pd.read_parquet(os.path.join(odd_dir, "count_lines.parquet"))


def _key(v):
    return "\u0000" if v is None or (isinstance(v, float) and pd.isna(v)) else str(v)


def test_duplicate_count_lines(spark, odd_dir, lines_pd):
    groups = {}
    for rec in lines_pd.to_dict("records"):
        k = (rec["file_name"], *[_key(rec[c]) for c in CONTENT_FIELDS])
        groups.setdefault(k, []).append(rec)
    expected = sorted((k[0], min(r["line_no"] for r in g), len(g)) for k, g in groups.items() if len(g) >= 2)
    got = sorted((r.file_name, r.first_line, r.copies) for r in quality.duplicate_count_lines(spark, odd_dir).collect())
    assert got == expected


def test_redelivered_files(spark, odd_dir, lines_pd):
    expected = {}
    for name, g in lines_pd.groupby("file_name"):
        landings = g["received_ts"].nunique()
        if landings < 2:
            continue
        bags = []
        for _, lg in g.groupby("received_ts"):
            bag = sorted(tuple(_key(v) for v in row) for row in lg[["line_no", *CONTENT_FIELDS]].itertuples(index=False))
            bags.append(bag)
        expected[name] = (landings, all(b == bags[0] for b in bags))
    got = {r.file_name: (r.landings, r.identical) for r in quality.redelivered_files(spark, odd_dir).collect()}
    assert got == expected


def test_late_lines_subset_of_valid_dates(spark, odd_dir):
    rows = quality.late_count_lines(spark, odd_dir).collect()
    assert rows and all(r.days_late > 30 and r.count_date is not None for r in rows)


def test_master_key_conflicts(spark, odd_dir):
    variants = pd.read_parquet(os.path.join(odd_dir, "variants.parquet"))
    ext = variants.dropna(subset=["external_id"]).drop_duplicates(["external_id", "product_id", "variant_id"])
    expected = {str(int(k)) for k, n in ext.groupby("external_id").size().items() if n > 1}
    got = {r.key_value for r in quality.master_key_conflicts(spark, odd_dir).collect() if r.kind == "external_id"}
    assert got == expected


def test_approx_distinct_within_bound(spark, odd_dir):
    facts = pd.read_parquet(os.path.join(odd_dir, "stock_counts.parquet"))
    exact = facts.drop_duplicates(["company_id", "location_id", "product_id", "variant_id"]).groupby(
        ["company_id", "location_id"]).size()
    for r in quality.approx_distinct_variants_per_location(spark, odd_dir).collect():
        assert abs(r.est_variants - exact[(r.company_id, r.location_id)]) <= 0.1 * exact[(r.company_id, r.location_id)]


def test_approx_quantiles_rank_bound(spark, odd_dir):
    facts = pd.read_parquet(os.path.join(odd_dir, "stock_counts.parquet")).dropna(subset=["quantity"])
    groups = {k: sorted(g["quantity"]) for k, g in facts.groupby(["product_id", "variant_id"])}
    for r in quality.approx_quantity_quantiles(spark, odd_dir).collect():
        values = groups[(r.product_id, r.variant_id)]
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= max(1, 0.01 * n) for rank in ranks)


def test_busiest_items(spark, odd_dir, lines_pd):
    def norm(v):
        if v is None:
            return None
        v = str(v).strip(" ").upper()
        return None if v in ("", "NULL") else v

    items = {}
    for rec in lines_pd.to_dict("records"):
        mode = norm(rec["match_mode"])
        if mode in ("CPD", "CCO"):
            pc, vc = norm(rec["product_code"]), norm(rec["variant_code"])
            code = f"{pc}|{vc}" if pc is not None and vc is not None else None
        elif mode == "CPE":
            code = norm(rec["external_code"])
        elif mode == "CBA":
            code = norm(rec["barcode"])
        else:
            code = None
        if code is not None:
            items[(mode, code)] = items.get((mode, code), 0) + 1
    total = len(lines_pd)
    got = {(r.match_mode, r.item_code): r.est_lines for r in quality.approx_busiest_items(spark, odd_dir).collect()}
    must = {k for k, n in items.items() if n >= 0.01 * total}
    assert must <= set(got)
    for k, est in got.items():
        assert items[k] >= 0.005 * total
        assert abs(est - items[k]) <= 0.001 * total


def test_sheet_ids_across_runs_restart_lines(spark, sf0001):
    rows = sheets.sheet_ids_across_runs(spark, sf0001).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault((r.received_ts, r.file_name), []).append(r)
    last = 0
    for run in sorted(by_run):
        rs = by_run[run]
        assert sorted(r.seq_no for r in rs) == list(range(1, len(rs) + 1))
        ids = sorted({r.sheet_id for r in rs})
        assert ids == list(range(last + 1, last + 1 + len(ids)))
        last = ids[-1]
