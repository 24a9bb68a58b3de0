"""Toxicity as maximum-scoring segments of a text.

Every word has a log-odds score of appearing in toxic rather than clean documents, estimated with
a Dirichlet prior so that rare words stay near zero. Words that tell nothing lower the score a
little, so a passage only stands out where telling words lie close together. A linear scan finds
every maximal segment of a text. The chance that a clean text of the same length holds segments
as good follows the extreme-value distribution of local scores, and gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from playmaker.llm.batches import pieces, text_function

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that stand in for words never seen with a label.
STEMS = (7, 6, 5, 4)
#: Words remembered by a task before it starts afresh.
REMEMBERED = 500_000

RESULT = StructType([
    StructField("score", DoubleType()),
    StructField("p_value", DoubleType()),
    StructField("n_words", LongType()),
    StructField("passages", ArrayType(StructType([
        StructField("start", IntegerType()), StructField("end", IntegerType()),
        StructField("score", DoubleType())]))),
])


def terms(word: str) -> list[str]:
    """The word, then its beginnings from long to short, marked as such."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class ToxicityModel:
    """Scores of telling terms and the chance behaviour of clean text.

    drift: what each other word subtracts. scale, rate: of the extreme-value distribution; ``rate``
    is how often a clean word starts a segment by chance. level: the p-value that scores 0.5.
    """

    weights: dict[str, float]
    drift: float
    scale: float
    rate: float
    level: float
    seen: dict[str, float] = field(default_factory=dict, repr=False)

    def weigh(self, words: list[str]) -> list[float]:
        seen = self.seen
        if len(seen) > REMEMBERED:
            seen.clear()
        for word in set(words).difference(seen):
            seen[word] = next((self.weights[t] for t in terms(word) if t in self.weights), 0.0)
        return [seen[word] for word in words]

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and each maximal segment as character start, end and score."""
        words = WORD.findall(text.lower())
        hits = [(i, w) for i, w in enumerate(self.weigh(words)) if w]
        if not hits:
            return len(words), []
        found = maximal_segments(hits, self.drift)
        # Lower-casing may change a text's length, so the places are looked up in the text itself.
        spans = [m.span() for m in WORD.finditer(text)]
        if len(spans) != len(words):
            spans = [m.span() for m in WORD.finditer(text.lower())]
        return len(words), [(spans[a][0], spans[b][1], s) for a, b, s in found]

    def p_value(self, n_words: int, scores: list[float]) -> float:
        """The chance of segments this good in a clean text: the best sum over the r best ones."""
        if not scores:
            return 1.0
        chance = math.log(max(n_words, 1) * self.rate)
        best, total = 0.0, 0.0
        for r, score in enumerate(sorted(scores, reverse=True), 1):
            excess = self.scale * score - chance
            if excess <= 0:
                break
            total += excess
            log_p = -total + (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
            best = min(best, log_p + r * math.log(2) - math.log(2))
        return -math.expm1(-math.exp(best)) if best < 0 else 1.0

    def score(self, text: str | None) -> tuple[float, float, int, list[tuple[int, int, float]]]:
        n_words, found = self.passages(text or "")
        p = self.p_value(n_words, [s for _, _, s in found])
        return (self.level / (self.level + p) if found else 0.0), p, n_words, found


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in one pass.

    ``hits`` are the positions with a positive score; all other positions score ``-drift``.
    Returns first position, last position and score of each segment. No segment can be made
    better by growing or shrinking it.
    """
    kept: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    total, last = 0.0, -1
    for at, weight in hits:
        total -= drift * (at - last - 1)
        segment = (total, total + weight, at, at)
        total, last = total + weight, at
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][0] >= segment[0]:
                j -= 1
            if j < 0 or kept[j][1] >= segment[1]:
                break
            segment = (kept[j][0], segment[1], kept[j][2], segment[3])
            del kept[j:]
        kept.append(segment)
    return [(first, end, after - before) for before, after, first, end in kept]


def term_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each term occurs: term, toxic, clean. Copies count once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            at = 0
            for part in pieces(batch.column("text")):
                for text in part:
                    words = set(WORD.findall(text.lower()))
                    counts[batch.column("label")[at].as_py()].update({t for w in words for t in terms(w)})
                    at += 1
            every = list(counts[0].keys() | counts[1].keys())
            yield pa.record_batch({"term": pa.array(every, pa.string()),
                                   "toxic": pa.array([counts[1][t] for t in every], pa.int64()),
                                   "clean": pa.array([counts[0][t] for t in every], pa.int64())})

    once = sample.withColumn("label", (F.col("label") > 0).cast("int")).dropDuplicates(["text", "label"])
    return (once.mapInArrow(count, "term string, toxic bigint, clean bigint")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit(sample: DataFrame, prior: float = 10.0, min_z: float = 4.0, min_weight: float = 2.0,
        max_terms: int = 50_000, drift: float = 0.1, level: float = 0.02) -> ToxicityModel:
    """Learn from texts with label 1 (toxic) or 0.

    prior: pseudo-documents that each term gets at the overall toxic share. min_z: how many standard
    errors above zero a term's log-odds must lie. min_weight: the least log-odds of a telling term;
    below it lie ordinary words that a few copied texts favour. max_terms: how many terms the model holds at most,
    the surest first. A sample without toxic or without clean texts gives a model that finds nothing.
    """
    labels = {r["label"]: r["n"] for r in
              sample.groupBy((F.col("label") > 0).cast("int").alias("label")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = labels.get(1, 0), labels.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel({}, drift, 1.0, 1.0, level)
    share = toxic / (toxic + clean)
    y1, y0 = F.col("toxic") + prior * share, F.col("clean") + prior * (1 - share)
    rows = (term_counts(sample)
            .select("term", "clean", (F.log(y1 / toxic) - F.log(y0 / clean)).alias("weight"),
                    F.sqrt(1 / y1 + 1 / y0).alias("error"))
            .filter((F.col("weight") > min_z * F.col("error")) & (F.col("weight") >= min_weight))
            .orderBy(F.desc(F.col("weight") / F.col("error")), "term").limit(max_terms).collect())
    if not rows:
        return ToxicityModel({}, drift, 1.0, 1.0, level)
    weights = {r["term"]: float(r["weight"]) for r in rows}
    # Chance hits per clean word: what the terms still have in clean texts, of some hundred words each.
    rate = (1 + sum(r["clean"] for r in rows if not r["term"].endswith("*"))) / (clean * 100)
    typical = sum(weights.values()) / len(weights)
    scale = local_scale(rate, typical, drift)
    return ToxicityModel(weights, drift, scale, rate * math.exp(scale * min(weights.values())), level)


def local_scale(rate: float, weight: float, drift: float) -> float:
    """The positive root x of rate * e^(x * weight) + (1 - rate) * e^(-x * drift) = 1."""
    low, high = 0.0, 1.0
    value = lambda x: rate * math.exp(x * weight) + (1 - rate) * math.exp(-x * drift) - 1
    while value(high) < 0 and high < 50:
        low, high = high, high * 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if value(mid) < 0 else (low, mid)
    return high


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score a text column: score 0 to 1, p_value, n_words and the passages found.

    Passages are character ranges of the text with their scores. A null or empty text, or one
    without telling words, has no passages and scores 0.
    """
    return text_function(lambda texts: [model.score(t) for t in texts], RESULT)(text)
