"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), with the documents its predecessor kept, and returns a table; all
but the last return documents with the columns they came with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.line_dedup import without_common_lines
from tidecast.llm.mixing import mixed
from tidecast.llm.near_dedup import one_of_each
from tidecast.llm.packing import packed
from tidecast.llm.quality_rules import passing
from tidecast.llm.storage import shared_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return passing(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many share; ``n_chars`` is the new length.

    Documents of which nothing is left go.
    """
    cleaned = without_common_lines(docs)
    changed = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    kept = cleaned.filter((F.col("n_dropped") == 0) | (F.btrim("clean_text") != ""))
    return kept.select(*[(changed[c] if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return packed(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
