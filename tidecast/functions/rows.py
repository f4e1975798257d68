"""Row multiplicity helpers that keep hot groups spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000


def replicate_rows(df: DataFrame, count_col: str, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Emits each row ``count_col`` times (0 drops it) and removes ``count_col``.

    A row with a very large count is first split into chunks of at most ``chunk``
    copies and the chunks are redistributed, so no single task writes a hot group.
    """
    n = F.col(count_col)
    chunks = df.filter(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / F.lit(chunk)).cast("bigint").cast("int"))))
    big = chunks.filter(n > chunk).repartition("_chunk", *[c for c in df.columns if c != count_col])
    small = chunks.filter(n <= chunk)
    def expand(part: DataFrame) -> DataFrame:
        size = F.least(F.lit(chunk), n - F.col("_chunk") * F.lit(chunk))
        return part.withColumn("_copy", F.explode(F.sequence(F.lit(1), size.cast("int"))))
    out = expand(small).unionByName(expand(big))
    return out.drop("_chunk", "_copy", count_col)
