"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.storage import stored


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add ``name``: the row's place (from 0) in the whole table sorted by ``order``.

    Rows are dealt to partitions by range, numbered there, and shifted by the sizes of the
    partitions before. Only those sizes, one per partition, meet in one task. Keep ``rows`` narrow.
    Rows that tie get places in any order; an empty table stays empty.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = dealt.groupBy("_part").count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(shifts, "_part")
            .withColumn(name, F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift"))
