"""Intermediate results on storage that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or set as the session's checkpoint folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the shared folder: computed once, safe when executors are lost."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """``rows`` kept as a Parquet table in the shared folder: smaller than ``stored``, and read by column."""
    path = f"{shared_folder(rows.sparkSession).rstrip('/')}/tidecast-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
