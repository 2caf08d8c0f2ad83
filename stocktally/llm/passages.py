"""Passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a text is cut, so the same passage is cut
at the same places wherever it stands, and an insertion moves no cut behind it.  Chunks are
compared in windows of neighbours that are long enough to count, since single chunks can be a few
bytes that unrelated texts share.  Overlapping windows that another document has too are a repeated passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.common import stored
from stocktally.sources.tables import read_table

# One byte in this many ends a chunk.
MEAN_CHUNK = 28
# Cuts closer than this to an earlier candidate are left out, so that tiny chunks are rare.
LEAST_CHUNK = 4
# A stretch without a cut (one repeated character, say) is cut at this length.
LARGEST_CHUNK = 1024
SLICE_BYTES = 1 << 22

# A fixed pseudo-random 32-bit number for each byte value.
GEAR = np.random.RandomState(2024).randint(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)


def cut_points(data: bytes) -> np.ndarray:
    """Ends of the content-defined chunks of ``data``, the last one being its length."""
    values, found = np.frombuffer(data, np.uint8), []
    for start in range(0, len(values), SLICE_BYTES):
        before = min(start, 31)
        rolling = GEAR[values[start - before:start + SLICE_BYTES]]
        for reach in (1, 2, 4, 8, 16):  # after these, each hash covers the 32 bytes up to its own
            longer = rolling.copy()
            longer[reach:] += rolling[:-reach] << np.uint32(reach)
            rolling = longer
        hits = np.flatnonzero(rolling[before:] < np.uint32((1 << 32) // MEAN_CHUNK))
        found.append(hits + start + 1)
    cuts = np.concatenate(found) if found else np.empty(0, np.int64)
    cuts = cuts[np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    ends = np.unique(np.append(cuts, len(values)))
    gaps = np.diff(ends, prepend=0)
    if len(values) and gaps.max() > LARGEST_CHUNK:
        ends = np.concatenate([np.append(np.arange(end - gap + LARGEST_CHUNK, end, LARGEST_CHUNK), end)
                               for end, gap in zip(ends, gaps)])
    return ends if len(values) else ends[:0]


def windows(stops: np.ndarray, least_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest windows of whole chunks with ``least_bytes`` or more.

    There is one from each chunk on and one up to each chunk, so that the windows inside a long enough
    stretch of chunks cover all of it."""
    begins, place = np.append(0, stops[:-1])[:len(stops)], np.arange(len(stops))
    last = np.searchsorted(stops, begins + least_bytes)
    first = np.searchsorted(begins, stops - least_bytes, "right") - 1
    onward, back = last < len(stops), first >= 0
    pairs = np.unique(np.concatenate([place[onward] * len(stops) + last[onward], first[back] * len(stops) + place[back]]))
    return begins[pairs // max(1, len(stops))], stops[pairs % max(1, len(stops))]


def chunk_table(docs: DataFrame, key: str = "doc_id", text: str = "text", least_bytes: int = 1) -> DataFrame:
    """(key, start_byte int, size int, digest): one row per chunk of every text; empty texts have none.

    With a larger ``least_bytes``, one row per window of neighbouring chunks that reaches it."""
    names = ["_key", "start_byte", "size", "digest"]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                keys, starts, sizes, digests = [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    data = text.encode()
                    begins, stops = windows(cut_points(data), least_bytes)
                    keys.append(np.full(len(stops), doc))
                    starts.append(begins)
                    sizes.append(stops - begins)
                    digests += [xxhash.xxh3_64_intdigest(data[a:b])
                                for a, b in zip(begins.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).astype(np.int64)),
                     *(pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, sizes)),
                     pa.array(np.array(digests, np.uint64).view(np.int64))], names)

    narrow = (docs.where(F.col(key).isNotNull() & (F.length(text) > 0))
              .select(F.col(key).cast("bigint").alias("_key"), F.col(text).alias("_text")))
    return (narrow.mapInArrow(run, "_key bigint, start_byte int, size int, digest bigint")
            .withColumnRenamed("_key", key))


def repeated_passages(docs: DataFrame, least_bytes: int = 100, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """(key, start_byte, end_byte, first_id): passages that other documents have too.

    A passage is a stretch of whole chunks, ``least_bytes`` or more (UTF-8 offsets; its ends may lie up to
    a few dozen bytes inside the true repeat).  ``first_id`` is the smallest key of a document that has
    it; the copy there is the one to keep.  Where parts of a repeat stand first in different documents,
    each part is a passage, and these can overlap.  Null and empty texts have no passages, and rows that
    repeat a key count as one document."""
    chunks = stored(chunk_table(docs, key, text, max(1, least_bytes)), "chunks").withColumnRenamed(key, "_key")
    # Stored, so that the join deals out both sides anew and can split a very common window.
    shared = stored(chunks.groupBy("digest").agg(F.min("_key").alias("first_id"), F.max("_key").alias("last_id"))
                    .where("first_id < last_id").select("digest", "first_id"), "shared-chunks")
    found = chunks.join(shared, "digest").select(
        "_key", "start_byte", (F.col("start_byte") + F.col("size")).alias("end_byte"), "first_id")
    by_place = Window.partitionBy("_key", "first_id").orderBy("start_byte", "end_byte")
    reached = F.max("end_byte").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("_new", F.when(F.col("start_byte") <= reached, 0).otherwise(1))
    run = F.sum("_new").over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    return (found.withColumn("_run", run).groupBy("_key", "first_id", "_run")
            .agg(F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte"))
            .select(F.col("_key").alias(key), "start_byte", "end_byte", "first_id"))


def passages_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with another, with the first document that has it."""
    return repeated_passages(read_table(spark, folder, "documents"))
