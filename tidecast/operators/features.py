"""Feature lookup: adding named features to rows on a lookup key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class FeatureLookupError(ValueError):
    """The feature table clashes with the input or repeats a key."""


def feature_lookup(df: DataFrame, features: DataFrame, key: str, feature_key: str,
                   label: str | None = None, label_as: str = "label") -> DataFrame:
    """Left lookup of every column of ``features`` on ``df[key] = features[feature_key]``.

    Feature names that clash with input columns, or a feature key that occurs
    twice, raise ``FeatureLookupError``: both would silently change the rows.
    The key check is one aggregate that returns at most one row.
    """
    names = [c for c in features.columns if c != feature_key]
    clash = sorted(set(names) & set(df.columns))
    if clash:
        raise FeatureLookupError(f"feature columns clash with input columns: {clash}")
    repeated = (features.groupBy(feature_key).count().filter(F.col("count") > 1).limit(1).collect())
    if repeated:
        raise FeatureLookupError(f"feature key {feature_key} repeats: {repeated[0][feature_key]!r}")
    out = df.join(features, df[key] == features[feature_key], "left")
    if feature_key != key:
        out = out.drop(features[feature_key])
    if label is not None:
        out = out.withColumnRenamed(label, label_as)
    return out
