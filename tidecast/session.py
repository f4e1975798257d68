"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tidecast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, Arrow, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    cores = os.cpu_count() or 8
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.ui.enabled", "false"))
    return builder.getOrCreate()


@contextmanager
def run_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Session settings that hold for the jobs run meanwhile; the former ones come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


ROWS_PER_TASK = 1_000_000


def bounded_tasks(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Jobs run meanwhile give each task about as much to group or sort, however many ``rows`` there are.

    Parquet packs many short rows into a split of the usual size, and a fixed number of shuffle partitions grows
    with the input, so the memory of a task would too.
    """
    return run_settings(spark, {
        "spark.sql.files.maxPartitionBytes": 16 * 1024 ** 2, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 ** 2,
        "spark.sql.shuffle.partitions": max(shuffle_partitions(spark), rows // ROWS_PER_TASK)})


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared checkpoint folder, where lost executors cannot take them along."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return rows.checkpoint()


def warehouse_dir(spark: SparkSession) -> str:
    """Where jobs write their named output tables unless told otherwise."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_tag(path: str) -> str:
    """A short stable tag of a source path, so what is kept for each source stays apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def output_path(spark: SparkSession, name: str, out_dir: str | None = None, data_dir: str | None = None) -> str:
    """Path of a job's output table ``name`` under ``out_dir``, or in the warehouse, where each data
    folder has tables of its own."""
    if out_dir or not data_dir:
        return f"{(out_dir or warehouse_dir(spark)).rstrip('/')}/{name}"
    return f"{warehouse_dir(spark)}/{name}-{source_tag(data_dir)}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
