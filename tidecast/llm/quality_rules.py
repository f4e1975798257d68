"""Document rules whose verdict also weighs how often the document's host breaks them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.storage import stored, written
from tidecast.llm.text import BLANKS, bound, whole, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30
#: Standard deviations by which a trusted host's failure rate lies below the usual one.
CERTAIN = 2
#: Strength of the prior, in documents, where hosts differ by no more than chance.
SAME_RATE = 1e15

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    keyed = F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.struct(F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"),
                           i.alias("i"))))

    def twice(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, k: F.coalesce(F.get(ranked, k - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(ranked, k + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        fresh = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(fresh, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(tokens) < 3, F.lit(0)).otherwise(bound(bound(keyed, twice), covered))


def _measures(text: Column) -> Column:
    solid = F.translate(text, BLANKS, "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return bound(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.char_length(solid).cast("long").alias("word_chars"),
        (F.char_length(solid) - F.char_length(F.translate(solid, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(tokens).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines")))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` of word, symbol and repetition counts.

    A missing text counts as empty: every count is 0.
    """
    return docs.withColumn("measures", _measures(whole(F.col(text))))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def strict_failed(m: Column) -> Column:
    """The base rules and two softer ones, on symbols and on repeated lines."""
    return (base_failed(m) | (100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["word_chars"])
            | (100 * m["n_dup_lines"] > MAX_DUPLICATE_LINE_PERCENT * m["n_lines"]))


def host_rates(judged: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures of the strict rules, the failure rate shrunk to all hosts' and ``trusted``.

    The prior is a beta distribution with the mean of the hosts' own rates and their variance beyond what
    chance explains, so a host with few documents is judged mostly by what is usual. A host is trusted if
    its record makes it all but certain that it fails less often than the prior's mean; hosts that differ
    only by chance are not. Documents without a host form one host.
    """
    hosts = written(judged.groupBy(host).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("strict_failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("chance")).first()
    level = prior["mean"] or 0.0
    single = level * (1 - level)
    spread = (prior["spread"] or 0.0) - single * (prior["chance"] or 0.0)
    strength = max(single * (1 - prior["chance"]) / spread - 1, 1.0) if spread > 0 else SAME_RATE
    shrunk = F.col("failure_rate")
    doubt = F.sqrt(shrunk * (1 - shrunk) / (F.col("n_docs") + strength + 1))
    return (hosts.withColumn("failure_rate", (F.col("n_failed") + level * strength) / (F.col("n_docs") + strength))
            .withColumn("trusted", shrunk + CERTAIN * doubt < level))


def judged(docs: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """Join the hosts' verdicts to measured documents: adds ``kept``.

    Documents that fail the base rules go. Unless its host is trusted, a document must also pass the
    strict rules; one that passes them all stays, whatever its host.
    """
    verdicts = hosts.select(F.col(host).alias("_host"), F.col("trusted").alias("_trusted"))
    return (docs.join(verdicts, docs[host].eqNullSafe(verdicts["_host"]), "left")
            .withColumn("kept", ~F.col("base_failed") & (~F.col("strict_failed") | F.col("_trusted")))
            .drop("_host", "_trusted"))


def _ruled(docs: DataFrame, text: str) -> DataFrame:
    m = F.col("measures")
    return (measured(docs, text).withColumn("base_failed", base_failed(m))
            .withColumn("strict_failed", strict_failed(m)))


def rule_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per document: its counts, ``base_failed`` and ``kept``.

    Repeated rows are judged one by one; an empty table gives no rows; other columns are ignored.
    """
    ruled = stored(_ruled(docs.select(key, host, text), text).select(key, host, "measures", "base_failed", "strict_failed"))
    return judged(ruled, host_rates(ruled, host), host).select(
        key, *[f"measures.{m}" for m in MEASURES], "base_failed", "kept")


def _fault(text: Column) -> Column:
    """2 for a text that fails the base rules, 1 for one that fails only the strict ones, else 0; measured once."""
    return bound(_measures(whole(text)), lambda m: F.when(base_failed(m), 2).when(strict_failed(m), 1).otherwise(0))


def passing(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``rule_verdicts`` keeps, with their own columns.

    Texts are measured once and written with their fault, which costs far less than to measure them again
    when the hosts are known. They are not shuffled unless there are very many hosts.
    """
    packed = written(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                 F.col(host).alias("_source"), _fault(F.col(text)).alias("_fault")))
    hosts = host_rates(packed.select("_source", (F.col("_fault") > 0).alias("strict_failed")), "_source")
    allowed = hosts.select(F.col("_source").alias("_host"), F.col("trusted").cast("int").alias("_allowed"))
    return (packed.join(allowed, F.col("_source").eqNullSafe(F.col("_host")), "left")
            .filter(F.col("_fault") <= F.coalesce("_allowed", F.lit(0))).select("doc.*"))
