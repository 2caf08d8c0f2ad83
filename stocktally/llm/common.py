"""Helpers shared by the corpus operators: text passes over Arrow batches, stored tables, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.operators.joins import checked_broadcast
from stocktally.session import scratch_path

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
               "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
               "array<bigint>": pa.list_(pa.int64())}
# Rows handled at a time inside a task, so that lists of long texts stay small.
ROWS_AT_A_TIME = 500


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def map_texts(df: DataFrame, key: str, text: str, columns: dict[str, str],
              build: Callable[[], Callable[[list[str | None]], list]], carry: str | None = None) -> DataFrame:
    """``key`` plus new ``columns`` (name: type) computed from whole texts.

    ``build`` runs once per task and returns a function from a list of texts to one list
    or Arrow array per column.  Only the key, the text and an int column to ``carry`` along are sent to Python;
    other columns are left out, so their names can't clash."""
    names, types = list(columns), [ARROW_TYPES[t] for t in columns.values()]
    kept = ["_key"] if carry is None else ["_key", "_carried"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(start, ROWS_AT_A_TIME)
                values = work(part.column(len(kept)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(v if isinstance(v, pa.Array) else pa.array(v, t)
                                                      for v, t in zip(values, types))], [*kept, *names])

    sent = [F.col(key).cast("bigint").alias("_key"), F.col(carry or key).cast("int").alias("_carried")]
    narrow = df.select(*sent[:len(kept)], F.col(text).alias("_text"))
    schema = ", ".join(["_key bigint", "_carried int"][:len(kept)] + [f"{n} {t}" for n, t in columns.items()])
    return narrow.mapInArrow(run, schema).withColumnsRenamed({"_key": key, "_carried": carry or "_carried"})


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    where: Column | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """At most ``max_rows`` labelled documents as (key, text, label), chosen by a hash of the key.

    The labels are cut to the bound before they meet the texts, so they are safe to broadcast.
    Rows with a null key or label are left out."""
    chosen = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    if where is not None:
        chosen = chosen.where(where)
    chosen = (chosen.groupBy(key).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(key), key).limit(max_rows))
    return docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key)


def without_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is not among ``keys``; rows with a null key stay.

    A short list travels to the rows, so that their texts need no shuffle; a long one is joined."""
    return df.join(checked_broadcast(keys.select(key).distinct()), key, "left_anti").select(*df.columns)
