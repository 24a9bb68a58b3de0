"""Phrases whose words occur together far more often than apart.

Counting every phrase of a corpus exactly would shuffle most of the corpus several times over. So a first
pass only finds out which phrases can be frequent: phrases are dealt by hash into parts, and for each part
mergeable Misra-Gries summaries keep more counters than its mass divided by the threshold, so that no
frequent phrase can fall out. A second pass counts the survivors exactly. Longer phrases are summarised only
where all their words, and then all their word pairs, survived before them. Survivors travel to the tasks as a
bitmap of fixed size; what it lets through by chance is counted too and then dropped for its count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmaker.operators.stage import materialize

#: Characters of text read at once; a single longer text is still read whole.
PIECE_CHARS = 4_000_000
#: Phrases that a task gathers before it hands on their counts.
GATHERED = 2_000_000
#: Counters of one part's summary at most, and how many times more they are than the guarantee needs.
COUNTERS, SPARE = 1_000_000, 4
#: The bitmap of survivors has two to the power of this many bits (16 MB).
BITMAP = 27
#: A-Z in small letters; punctuation and line ends as a byte that UTF-8 never uses.
BREAK = b"\xff"
LETTERS = bytes(255 if chr(i) in ".,;:!?\n\v\f\r" else i + 32 if 65 <= i <= 90 else i for i in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts in one language, with breaks between pieces, and the keys of their phrases."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.words = BREAK.join(texts).translate(LETTERS).replace(BREAK, b" \xff ").split()
        encoded = pa.array(self.words, pa.binary()).dictionary_encode()
        self.codes, self.kinds = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
        seed, digest = xxhash.xxh64_intdigest(lang), xxhash.xxh64_intdigest
        self.kind_keys = np.fromiter((digest(word, seed) for word in self.kinds), np.uint64, len(self.kinds))
        self.keys = self.kind_keys[self.codes]
        self.inside = np.array([word != BREAK for word in self.kinds], bool)[self.codes]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 1: the keys of the phrases that start at each word, and which lie within a piece."""
        keys, inside = self.keys, self.inside
        for length in range(1, longest + 1):
            if length > 1:
                keys = keys[:-1] * STEP + self.keys[length - 1:]
                inside = inside[:-1] & self.inside[length - 1:]
            if not len(keys):
                return
            yield length, keys, inside


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of record batches (lang, text), some texts of one language at a time."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            texts.setdefault(lang, []).append(text.as_py())
        for lang, own in texts.items():
            ends = np.cumsum([len(text) for text in own]) // PIECE_CHARS
            for low, high in zip(*(np.searchsorted(ends, np.unique(ends), side) for side in ("left", "right"))):
                yield lang, Words(lang, own[low:high])


def over_words(documents: DataFrame, task: Callable[[Iterator[tuple[str, Words]]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """What ``task`` makes of the words of each partition of documents (lang, text)."""
    return documents.mapInArrow(lambda batches: task(read_words(batches)), schema)


class Bitmap:
    """A set of phrase keys of fixed size, which may also hold some that were never put in."""

    def __init__(self, keys: DataFrame):
        """``keys`` has a column key. At most 4,096 rows of 4 KB each pass through the driver."""
        place = F.shiftrightunsigned("key", 64 - BITMAP) + 1  # Spark's bitmaps count from one
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
        self.bits = np.zeros(2 ** BITMAP // 8, np.uint8)
        for row in parts:
            self.bits[(row["part"] - 1) * len(row["bits"]):][:len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - BITMAP)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, none more than ``missed`` below the true count.

    Whenever a merge leaves too many counters, all are lowered until they fit. That takes at least
    ``capacity`` + 1 times as much off the whole mass as off one counter, so ``missed`` stays below the mass
    divided by the capacity, in whatever order summaries are merged.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        over = len(self.keys) - self.capacity
        if over > 0:
            cut = np.partition(self.counts, over - 1)[over - 1]
            self.missed += int(cut)
            self.keys, self.counts = self.keys[self.counts > cut], self.counts[self.counts > cut] - cut


def frequent(documents: DataFrame, known: Bitmap, lengths: range, n_words: int, min_count: int) -> DataFrame:
    """The keys of all phrases that may occur ``min_count`` times: every one that does, and few others.

    ``known`` holds the words (for pairs) or the word pairs (for longer phrases) that may.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                SPARE * len(lengths) * n_words // (min_count * COUNTERS) + 1)

    def summarise(pieces: Iterator[tuple[str, Words]]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys, counts = summed(np.concatenate(held), np.concatenate(sums))
            part = (keys % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            keys, counts, part = keys[order], counts[order], part[order]
            found, starts = np.unique(part, return_index=True)
            ends = [*starts[1:], len(part)]
            return pa.RecordBatch.from_pydict({
                "part": pa.array(found), "mass": pa.array(np.add.reduceat(counts, starts)),
                "keys": [keys[a:b].tobytes() for a, b in zip(starts, ends)],
                "counts": [counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)]})

        held, sums = [], []
        for _, words in pieces:
            allowed = None
            for length, keys, inside in words.phrases(lengths[-1]):
                if length < lengths[0]:
                    allowed = inside & known.holds(keys)
                    continue
                # A phrase can be frequent only if both phrases in it that are one word shorter can.
                allowed = allowed[:-1] & allowed[1:]
                own, counts = np.unique(keys[allowed], return_counts=True)
                held.append(own)
                sums.append(counts)
            if sum(map(len, held)) > GATHERED:
                yield packed()
                held, sums = [], []
        if sum(map(len, held)):
            yield packed()

    summaries = materialize(over_words(documents, summarise, "part bigint, mass bigint, keys binary, counts binary"), "phrase-summaries")
    mass = summaries.groupBy("part").agg(F.sum("mass").alias("total"))  # one row for each part

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def survivors() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array(summary.keys[summary.counts + summary.missed >= min_count].view(np.int64))})
        part = summary = None
        for batch in batches:
            for now, total, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if now != part:
                    if summary:
                        yield survivors()
                    part, summary = now, Summary(SPARE * total // min_count + 1)
                summary.merge(np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64))
        if summary:
            yield survivors()

    dealt = (summaries.join(F.broadcast(mass), "part").select("part", "total", "keys", "counts")
             .repartition(parts, "part").sortWithinPartitions("part"))
    return materialize(dealt.mapInArrow(merged, "key bigint"), "frequent-phrases")


def counted(documents: DataFrame, known: Bitmap | None, lengths: range, min_count: int) -> DataFrame:
    """Exact counts of the phrases in ``known`` (None: all) that occur ``min_count`` times: lang, phrase, key, n.

    For words, a row without a phrase counts all words of its language.
    """
    def count(pieces: Iterator[tuple[str, Words]]) -> Iterator[pa.RecordBatch]:
        for lang, words in pieces:
            phrases, found, sums = [], [], []
            for length, keys, inside in words.phrases(lengths[-1]):
                if length < lengths[0]:
                    continue
                at = np.flatnonzero(inside & known.holds(keys) if known else inside)
                own, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                phrases += [b" ".join(words.words[i:i + length]) for i in at[first].tolist()]
                found.append(own)
                sums.append(counts)
            if lengths[0] == 1:
                phrases.append(None)
                found.append(np.zeros(1, np.uint64))
                sums.append(np.array([words.inside.sum()]))
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                "key": pa.array(np.concatenate(found).view(np.int64)) if found else pa.array([], pa.int64()),
                "n": pa.array(np.concatenate(sums).astype(np.int64)) if sums else pa.array([], pa.int64())})

    rows = over_words(documents, count, "lang string, phrase string, key bigint, n bigint")
    return materialize(rows.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))
                       .filter(F.col("phrase").isNull() | (F.col("n") >= min_count)), "phrase-counts")


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Phrases (lang, phrase, n) with the score of their weakest cut: lang, phrase, a, l, r, n, score.

    All parts of a frequent phrase are frequent, so their counts are all there.
    """
    counts = phrases.union(words.filter("phrase is not null").select("lang", "phrase", "n"))
    size = "size(split(phrase, ' '))"
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.expr(f"explode(sequence(1, {size} - 1))").alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr(f"substring_index(phrase, ' ', k - {size})").alias("right"))
    totals = words.filter("phrase is null").select("lang", F.col("n").alias("total"))
    parts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
             .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
             .join(totals, "lang"))
    # Decimals of 38 digits keep the products exact.
    exact = "cast(1000 * cast(a as decimal(18,0)) * total as decimal(38,0)) div cast(cast(l as decimal(18,0)) * r as decimal(38,0))"
    weakest = F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("cut")
    return parts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def inner_phrases(phrases: DataFrame) -> DataFrame:
    """The phrases of two words and more inside longer ones: lang, phrase, and the greatest count of one around it."""
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), length ->
                      transform(sequence(1, size(words) - length + 1), at -> array_join(slice(words, at, length), ' '))))""")
    return (phrases.withColumn("words", F.split("phrase", " ")).filter("size(words) > 2")
            .select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around")))


def collocations(documents: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``documents`` has lang and text; a null lang is ``und``. Words are what blanks separate, with A-Z in small
    letters; a phrase has 2 to ``max_words`` of them and doesn't run over punctuation or line ends. a counts
    the phrase, l and r its two parts where it is cut, n all words of the language. The score, 1000 a n / (l r)
    rounded down, is that of the cut that makes it least. A phrase that never occurs outside one longer
    frequent phrase is left out. Texts of any length are read whole, repeated rows count again, null and empty
    texts have no words, and other columns are ignored. An empty table has no phrases.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    words = counted(texts, None, range(1, 2), min_count)
    n_words = words.filter("phrase is null").agg(F.sum("n")).first()[0] or 0
    pairs = frequent(texts, Bitmap(words.filter("phrase is not null")), range(2, 3), n_words, min_count)
    longer = frequent(texts, Bitmap(pairs), range(3, max_words + 1), n_words, min_count) if max_words > 2 else pairs.limit(0)
    phrases = counted(texts, Bitmap(pairs.union(longer)), range(2, max_words + 1), min_count)
    kept = (scored(phrases.select("lang", "phrase", "n"), words).join(inner_phrases(phrases), ["lang", "phrase"], "left")
            .filter("around is null or around < a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
