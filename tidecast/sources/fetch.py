"""Calling a source once per key on the executors."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FetchFn = Callable[[object, str | None, str | None], pd.DataFrame]


def keyed_fetch(keys_df: DataFrame, key: str, fetch: FetchFn, schema: str, start: str | None = None,
                end: str | None = None, on_error: str = "raise", num_partitions: int | None = None) -> DataFrame:
    """Rows returned by ``fetch(key_value, start, end)`` for every distinct key, in parallel.

    Keys are spread over ``num_partitions`` tasks (default: the shuffle
    partitions) so the calls run concurrently, one per key. ``fetch`` returns a
    pandas frame with the columns of ``schema`` (the key column included).
    A failing key raises by default; ``on_error="skip"`` drops it, and
    ``on_error="report"`` keeps one row for it with NULL values and the message
    in ``fetch_error`` (NULL on fetched rows).
    """
    if on_error not in ("raise", "skip", "report"):
        raise ValueError("on_error must be 'raise', 'skip' or 'report'")
    names = [f.strip().split()[0] for f in schema.split(",")]
    out_schema = schema + ", fetch_error string"
    n = num_partitions or int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def call(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        value = group[0]
        try:
            got = fetch(value, start, end)
            got = got.reindex(columns=names)
            got["fetch_error"] = None
            return got
        except Exception as exc:
            if on_error == "raise":
                raise
            if on_error == "skip":
                return pd.DataFrame(columns=names + ["fetch_error"])
            row = {c: None for c in names}
            row[key] = value
            row["fetch_error"] = f"{type(exc).__name__}: {exc}"
            return pd.DataFrame([row], columns=names + ["fetch_error"])

    keys = keys_df.select(key).filter(F.col(key).isNotNull()).distinct().repartition(n, key)
    return keys.groupBy(key).applyInPandas(call, out_schema)
