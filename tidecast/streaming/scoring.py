"""Streaming scoring: each request is answered and logged exactly once."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import scoring
from tidecast.streaming.runner import file_stream, landing, path_exists, read_output, run_available

REQUEST_SCHEMA = "request_id BIGINT, received_at TIMESTAMP, method STRING, payload STRING"
LOG_COLUMNS = ("request_id", "received_at", "method", "ok", "result", "error")


def stream_scoring(spark: SparkSession, source: str, model: PipelineModel, log: str, checkpoint: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Scores arriving requests into a log with one row per request.

    Each batch writes its own ``epoch`` partition (overwritten if the batch is
    replayed) and skips requests already answered by earlier batches, so a
    retried or replayed request never gets a second row.
    """
    folder, name = landing(spark, source)

    def batch(df: DataFrame, epoch: int) -> None:
        reqs = df.dropDuplicates(["request_id"])
        if path_exists(spark, log):
            done = spark.read.parquet(log).filter(F.col("epoch") != epoch).select("request_id")
            reqs = reqs.join(done, "request_id", "left_anti")
        answered = scoring.scoring_log(reqs, model).withColumn("epoch", F.lit(epoch).cast("bigint"))
        (answered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(log))

    run_available(file_stream(spark, folder, REQUEST_SCHEMA, files_per_trigger, name), checkpoint, batch,
                  name="scoring")
    schema = ("request_id bigint, received_at timestamp, method string, ok boolean, result string, "
              "error string")
    return read_output(spark, log, schema).select(*LOG_COLUMNS)
