"""Complete runs, reruns, the incremental ledger and the streaming import."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from stocktally.plans import imports, incremental
from stocktally.sources.tables import Masters, read_count_lines
from stocktally.streaming.imports import run_stream_import


def test_incremental_ledger(spark, sf0001, tmp_path):
    lines = read_count_lines(spark, sf0001)
    masters = Masters.load(spark, sf0001)
    state = str(tmp_path)
    bounds = lines.agg(F.min("received_ts"), F.max("received_ts")).collect()[0]
    middle = bounds[0] + (bounds[1] - bounds[0]) / 2
    a = incremental.run_incremental_import(spark, lines, masters, state, received_until=middle)
    b = incremental.run_incremental_import(spark, lines, masters, state)
    c = incremental.run_incremental_import(spark, lines, masters, state)
    landings = lines.select("file_name", "received_ts").distinct().count()
    assert a > 0 and a + b == landings and c == 0
    ledger = spark.read.parquet(f"{state}/ledger")
    totals = ledger.agg(F.sum("lines"), F.sum("success"), F.sum("errors")).collect()[0]
    status = {r.status: r.lines for r in imports.status_summary(spark, sf0001).collect()}
    assert totals[0] == lines.count() and totals[1] == status.get("Success", 0) and totals[2] == status["Error"]
    facts = incremental.LandingLedger(state).committed(spark, "stock_counts")
    assert facts.count() == totals[1]
    assert facts.select("sheet_id", "line_no").distinct().count() == totals[1]


def test_stream_import_matches_batch_and_resumes(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    ckpt = str(tmp_path / "ckpt")
    source = f"{sf0001}/count_lines.parque[t]"
    masters = Masters.load(spark, sf0001)
    query, handler = run_stream_import(spark, source, masters, out, ckpt)
    query.awaitTermination()
    query, handler = run_stream_import(spark, source, masters, out, ckpt)   # resume: nothing new
    query.awaitTermination()
    cols = ["file_name", "line_no", "received_ts", "status", "step_name", "error_description", "product_id",
            "variant_id", "quantity", "unit_cost", "cost_note"]
    streamed = handler.audit(spark).select(*cols)
    batch = imports.import_counts_strict(spark, sf0001).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert handler.facts(spark).count() == batch.where(F.col("status") == "Success").count()
