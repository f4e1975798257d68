"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.ordering import numbered
from tidecast.llm.storage import stored
from tidecast.llm.text import word_count

MAX_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
#: Seeds that each source can choose from.
SEEDS = 32


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give sources, in code-point order with the missing one last, ``weights`` in turn."""
    ranked = numbered(sizes, F.col("source").asc_nulls_last())
    turn = F.get(F.array(*[F.lit(w) for w in weights]), (F.col("position") % len(weights)).cast("int"))
    return ranked.withColumn("weight", turn).drop("position")


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the total size among sources by weight; add ``target`` and ``rate``.

    ``sizes`` has source, source_size and weight. No target passes ``max_repeats`` times its source's
    size; what is above goes to the others by weight, until none is above. Each turn sums the table
    up to two numbers, so the sources themselves stay distributed. A source of size 0 has target 0.
    """
    limit = F.col("source_size") * float(max_repeats)
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = limit <= F.col("weight") * level
        held = sizes.agg(F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)).alias("held"),
                         F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("open"),
                         F.count(F.when(above, 1)).alias("capped")).first()
        if held["capped"] == capped or not held["open"]:
            break
        level, capped = (total - held["held"]) / held["open"], held["capped"]
    target = F.least(limit, F.col("weight") * level)
    return (sizes.withColumn("target", target)
            .withColumn("rate", F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0)))


def copies(rate: Column, mark: Column, seed: Column | int = 0) -> Column:
    """floor(rate), plus one with probability equal to the rest, drawn from a hash of ``mark`` and ``seed``."""
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    draw = F.shiftrightunsigned(F.xxhash64(mark, seed), 11) / float(1 << 53)
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _closest_seeds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the seed, of ``SEEDS`` many, that brings each source's mix closest to its target.

    Independent draws over a few dozen documents miss their expected sum widely; the best of several do not.
    """
    drawn = sized.join(targets.select(F.col("source").alias("_source"), "rate"), F.col("source").eqNullSafe(F.col("_source")))
    sums = drawn.groupBy("source").agg(F.array(*[
        F.sum(F.col("size") * copies(F.col("rate"), F.col("mark"), k)) for k in range(SEEDS)]).alias("sums"))
    sums = targets.join(sums.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    miss = F.transform("sums", lambda s, k: F.struct(F.abs(s - F.col("target")).alias("miss"), k.alias("seed")))
    return sums.withColumn("seed", F.array_min(miss)["seed"]).drop("sums")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """Per document: its size in words, its source's size and target, its copies and the words the mix takes.

    Missing texts have size 0; documents without a source form one source, the last. An empty table
    gives no rows. Rows that repeat both id and text are drawn alike.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark")))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = stored(_closest_seeds(sized, source_targets(stored(cycled_weights(sizes, weights)))))
    return (sized.join(targets.drop("source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies(F.col("rate"), F.col("mark"), F.col("seed")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as ``mix_plan`` takes it, with their own columns.

    Rows that repeat a document id are each taken as often as the first of them; so are rows without one.
    """
    plan = (mix_plan(docs, weights, seed).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_n"))
            .filter("_n > 0").withColumnRenamed("doc_id", "_id"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return (packed.join(plan, F.col("doc.doc_id").eqNullSafe(F.col("_id")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("_n"))).alias("_copy")).select("doc.*"))
