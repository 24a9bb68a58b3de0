"""Quality rules for documents, with a verdict on each host.

Rules count words, symbols, repeated lines and repeated phrases of every document. Whether a host is
trusted depends on how many of its documents fail: the rate is drawn towards that of all hosts, the
more so the fewer documents it has (a beta prior fitted to the hosts' own rates). Documents of hosts
that fail as a whole are rejected with it. Everything here is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmaker.operators.stage import materialize

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A phrase is so many words in a row.
PHRASE = 3


def let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """What white space separates, as an array."""
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in phrases that the text has twice or more.

    Phrase hashes are sorted with their place in the low bits, so equal phrases become neighbours. The
    places of the repeated ones are sorted again, and each covers the words up to the next one's.
    """
    def of_hashes(hashes: Column) -> Column:
        # As many low bits as the places need.
        low = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(hashes) + 1.0))).cast("long") - 1
        packed = let(low, lambda mask: F.sort_array(F.transform(
            hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))))
        return let(low, lambda mask: let(packed, lambda p: of_sorted(hashes, p, mask)))

    def of_sorted(hashes: Column, packed: Column, mask: Column) -> Column:
        full = F.transform(packed, lambda p: F.get(hashes, p.bitwiseAND(mask).cast("int")))
        return let(full, lambda h: covered(F.sort_array(F.filter(F.transform(packed, lambda p, i: F.when(
            (F.get(h, i) == F.get(h, i - 1)) | (F.get(h, i) == F.get(h, i + 1)), p.bitwiseAND(mask))),
            lambda p: p.isNotNull()))))

    def covered(places: Column) -> Column:
        return let(places, lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(PHRASE)), F.lit(PHRASE))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    def of_words(w: Column) -> Column:
        hashes = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, PHRASE)))),
                         F.lit(1), F.greatest(F.size(w) - (PHRASE - 1), F.lit(0)))
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                   .otherwise(of_hashes(h)))

    return let(words, of_words)


def with_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """The rows with a struct ``counts`` of rule counts. A null text has no words."""
    column = F.coalesce(F.col(text), F.lit(""))
    words = words_of(column)
    return documents.withColumn("counts", F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.translate(column, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(column) - F.length(F.translate(column, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines(column).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words")))


def failed(counts: str = "counts", min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a document fails by itself: too short, or mostly repeated phrases."""
    return ((F.col(f"{counts}.n_words") < min_words)
            | (100 * F.col(f"{counts}.n_repeat_words") > max_repeat_percent * F.col(f"{counts}.n_words")))


def host_verdicts(documents: DataFrame, max_rate: float) -> DataFrame:
    """One row per host: host, n_documents, n_failed, the drawn-in failure rate, and host_failed.

    ``documents`` has columns host and base_failed. The prior has the mean and the spread of the
    hosts' rates; where they hardly differ it is as heavy as ten thousand documents.
    """
    hosts = documents.filter("host is not null").groupBy("host").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_documents")
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_documents")).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = prior["mean"] or 0.0, prior["spread"] or 0.0
    weight = min(1e4, max(1.0, mean * (1 - mean) / spread - 1)) if spread else 1e4
    return (hosts.withColumn("host_rate", (F.col("n_failed") + mean * weight) / (F.col("n_documents") + weight))
            .select("host", "n_documents", "n_failed", "host_rate", (F.col("host_rate") > max_rate).alias("host_failed")))


def apply_rules(documents: DataFrame, key: str | Column, host: str, text: str = "text",
                max_rate: float = 0.8) -> DataFrame:
    """Judge every document: key, counts, base_failed, host_rate, kept.

    ``key`` is any column or struct to carry along, so no name can clash. A document is kept unless it
    fails by itself or its host's drawn-in failure rate is above ``max_rate``. A null host has no
    verdict, and its documents stand for themselves. Repeated rows are judged and counted each.
    """
    carried = key if isinstance(key, Column) else F.col(key)
    judged = (with_counts(documents.select(carried.alias("key"), F.col(host).alias("host"), F.col(text).alias("text")))
              .select("key", "host", "counts", failed().alias("base_failed")))
    judged = materialize(judged, "host-rules")
    return (judged.join(host_verdicts(judged, max_rate), "host", "left")
            .select("key", "counts", "base_failed", "host_rate",
                    (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept")))
