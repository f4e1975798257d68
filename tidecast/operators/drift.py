"""How far the values that a model is asked about have moved from those that it was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.functions.running import running_totals
from tidecast.session import stored

SIDES = ("train", "scored")


def _values(features: Sequence[tuple[str, str]]) -> Column:
    """A row per feature: its name and its value in the column of its kind."""
    def value(name: str, kind: str) -> Column:
        value = F.col(name).cast(kind)
        if kind == "double":
            value = F.when(~F.isnan(value), value)
        return F.struct(F.lit(name).alias("feature"), *[
            (value if kind == of else F.lit(None)).cast(of).alias(column)
            for column, of in (("text", "string"), ("whole", "bigint"), ("real", "double"))])
    return F.inline(F.array(*[value(name, kind) for name, kind in features]))


def feature_drift(train: DataFrame, scored: DataFrame, features: Sequence[tuple[str, str]]) -> DataFrame:
    """Per feature: values and missing values of each side, and the distance between the two distributions.

    ``features`` lists names and types (string, bigint or double). The distance of texts is half the sum of the
    differences between the shares of each value (total variation), that of numbers the largest difference
    between the shares of values up to any number (Kolmogorov-Smirnov). Both lie between 0 and 1. NaN counts as
    missing; a side without values gives no distance.

    Equal values are counted before anything is shuffled. The sums over sorted numbers are built range by range,
    so no task holds all values of a feature.
    """
    sides = [rows.select(_values(features)).withColumn("side", F.lit(side)) for side, rows in zip(SIDES, (train, scored))]
    counts = stored(sides[0].unionByName(sides[1]).groupBy("feature", "text", "whole", "real").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in SIDES]))
    missing = F.coalesce("text", F.col("whole").cast("string"), F.col("real").cast("string")).isNull()
    totals = counts.groupBy("feature").agg(
        *[F.sum(F.when(~missing, F.col(side)).otherwise(0)).alias(f"n_{side}") for side in SIDES],
        *[F.sum(F.when(missing, F.col(side)).otherwise(0)).alias(f"{side}_nulls") for side in SIDES])
    gap = F.abs(F.try_divide("train", "n_train") - F.try_divide("scored", "n_scored"))
    words = counts.filter(F.col("text").isNotNull()).select("feature", *SIDES).join(totals, "feature")
    upto = running_totals(counts.filter(~missing & F.col("text").isNull()), ["feature"], ["whole", "real"], SIDES)
    numbers = upto.select("feature", *SIDES).join(totals, "feature")
    half = F.sum(gap) / 2
    distances = words.groupBy("feature").agg(F.when(half > 1, 1.0).otherwise(half).alias("distance")).unionByName(
        numbers.groupBy("feature").agg(F.max(gap).alias("distance")))
    named = train.sparkSession.createDataFrame([(name,) for name, _ in features], "feature string")
    return named.join(totals, "feature", "left").join(distances, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_train", "n_scored", "train_nulls", "scored_nulls")],
        "distance")
