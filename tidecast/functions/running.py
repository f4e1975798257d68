"""Running sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.session import stored


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Replaces ``columns`` by their sums up to each row, within ``keys`` in the order of ``order``.

    Rows are dealt to tasks by ranges, summed up there and shifted by the totals of the ranges before. Only those
    totals meet, so one key may hold nearly all rows. Order columns must tell the rows of a key apart.
    """
    dealt = stored(rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    totals = dealt.groupBy("_part", *keys).agg(*[F.sum(c).alias(c) for c in columns])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("_part", *keys, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in columns])
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.select("*", *[F.sum(c).over(inside).alias(f"_upto_{c}") for c in columns]).join(shifts, ["_part", *keys])
    kept = [c for c in rows.columns if c not in columns]
    return summed.select(*kept, *[(F.col(f"_upto_{c}") + F.col(f"_before_{c}")).alias(c) for c in columns])
