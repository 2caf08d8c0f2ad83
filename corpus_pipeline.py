"""Turns raw documents into token ids for training: filter, deduplicate, mask secrets, mix, encode.

Each stage takes (spark, docs, folder) and works on all documents that the one before it kept.  Its
result is written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktally.llm.byte_pairs import encode_texts, read_vocabulary
from stocktally.llm.common import stored
from stocktally.llm.mixing import damped_weights, in_mixed_order
from stocktally.llm.secrets import without_secrets
from stocktally.llm.simhash import keep_one_of_each
from stocktally.llm.toxicity import without_toxic
from stocktally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a model learned from the labels finds toxic."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return keep_one_of_each(docs, shingle=3, distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, and ``n_chars`` follows the text."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that mixes the sources to damped weights; every document stays."""
    return in_mixed_order(docs, damped_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, shard, token_ids); shards, read by number, follow the mixed order."""
    shard = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    numbered = docs.select("doc_id", "text", F.when(shard != "", shard).otherwise("0").cast("int").alias("shard"))
    return encode_texts(numbered, read_vocabulary(), carry="shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
