"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are features of the line and of the lines next
to it, and the state of the neighbours: bad lines come in runs. The chain's exact marginals, from
a forward and a backward pass, are averaged over the document, weighted by line length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from playmaker.llm.batches import pieces, text_function

#: Characters that running prose hardly uses.
SYMBOLS = "#*$%&|<>{}[]=~^_\\/@+"
N_FEATURES = 12
RESULT = StructType([StructField("score", DoubleType()), StructField("n_lines", LongType()),
                     StructField("n_bad_lines", LongType())])


def line_features(line: str, known: bool) -> tuple[float, ...]:
    """Features of one line, each about 0 to 1; ``known``: an earlier line is equal."""
    words = line.split()
    n, size = len(words) or 1, len(line) or 1
    return (1.0,
            math.log1p(len(line)) / 8,
            len(words) / (len(words) + 8),
            sum(map(str.isupper, words)) / n,
            min(1.0, sum(map(line.count, SYMBOLS)) / n),
            min(1.0, line.count("!") / n),
            1 - len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            min(1.0, 5 * sum(map(line.count, "0123456789")) / size),
            float(line.rstrip()[-1:] in tuple(".!?:;\"')")),
            min(2.0, size / n / 8),
            float(known))


def lines_of(text: str | None) -> list[str]:
    """The lines that are not blank; one empty line where there are none."""
    return [line for line in (text or "").split("\n") if line.strip()] or [""]


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for every line, with those of the lines before and after; line lengths."""
    lines, seen, own = lines_of(text), set(), []
    for line in lines:
        own.append(line_features(line, line in seen))
        seen.add(line)
    x = np.array(own, np.float32)
    edge = np.zeros((1, N_FEATURES), np.float32)
    around = np.hstack([x, np.vstack([edge, x[:-1]]), np.vstack([x[1:], edge])])
    return around, np.array([len(line) + 1 for line in lines], np.float64)


class Chains:
    """Chains of two states laid end to end, walked one position of every chain at a time."""

    def __init__(self, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        self.starts, self.lengths, self.n = starts[order], lengths[order], int(lengths.sum())
        longest = int(self.lengths[0]) if len(lengths) else 0
        self.running = np.searchsorted(-self.lengths, -np.arange(longest), side="left")

    def passes(self, good: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log forward and backward values; ``good`` is the log-odds that each line itself gives."""
        emit = np.stack([np.zeros_like(good), good], axis=1)
        forward, backward = np.zeros((self.n, 2)), np.zeros((self.n, 2))
        for t, k in enumerate(self.running):
            at = self.starts[:k] + t
            before = np.logaddexp.reduce(forward[at - 1][:, :, None] + links, axis=1) if t else 0.0
            forward[at] = before + emit[at]
        for t in range(len(self.running) - 1, 0, -1):
            at = self.starts[:self.running[t]] + t
            backward[at - 1] = np.logaddexp.reduce(links + (emit[at] + backward[at])[:, None, :], axis=2)
        return forward, backward

    def marginals(self, good: np.ndarray, links: np.ndarray) -> np.ndarray:
        """The probability that each line is good."""
        forward, backward = self.passes(good, links)
        both = forward + backward
        return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))


@dataclass
class QualityModel:
    weights: np.ndarray
    links: np.ndarray

    def score(self, texts: list[str | None]) -> list[tuple[float, int, int]]:
        found = [document_features(text) for text in texts]
        counts = np.array([len(size) for _, size in found])
        x = np.concatenate([x for x, _ in found])
        good = Chains(counts).marginals(x.astype(np.float64) @ self.weights, self.links)
        sizes = np.concatenate([size for _, size in found])
        first = np.cumsum(counts) - counts
        score = np.add.reduceat(good * sizes, first) / np.add.reduceat(sizes, first)
        bad = np.add.reduceat((good < 0.5).astype(np.int64), first)
        return list(zip(np.clip(score, 0, 1).tolist(), counts.tolist(), bad.tolist()))


def fit(sample: DataFrame, max_chars: int = 50_000, steps: int = 150, rate: float = 0.1,
        penalty: float = 1e-3) -> QualityModel:
    """Learn from texts with label 1 (good) or 0; a document's label counts for all its lines.

    The features of the sample's lines are gathered on the driver. The sample's number of rows and
    ``max_chars``, above which a text isn't learned from, bound them. Scoring knows no such limit.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column("label").to_pylist(), 0
            for part in pieces(batch.column("text")):
                x = [document_features(text)[0].astype(np.float16).tobytes() for text in part]
                yield pa.record_batch({"label": pa.array(labels[at:at + len(part)], pa.int32()),
                                       "x": pa.array(x, pa.binary())})
                at += len(part)

    rows = (sample.selectExpr("text", "cast(label > 0 as int) label").filter(f"length(text) <= {max_chars}")
            .mapInArrow(features, "label int, x binary").collect())
    width = 3 * N_FEATURES
    if not rows:
        return QualityModel(np.zeros(width), np.zeros((2, 2)))
    docs = [np.frombuffer(r["x"], np.float16).reshape(-1, width) for r in rows]
    counts = np.array([len(d) for d in docs])
    x = np.concatenate(docs).astype(np.float64)
    truth = np.repeat([float(r["label"]) for r in rows], counts)
    importance = np.repeat(1 / counts, counts)  # every document weighs the same
    return descend(x, truth, counts, importance, steps, rate, penalty)


def descend(x: np.ndarray, truth: np.ndarray, counts: np.ndarray, importance: np.ndarray,
            steps: int, rate: float, penalty: float) -> QualityModel:
    """Maximise the conditional likelihood of the line states by gradient steps (Adam)."""
    chains, width = Chains(counts), x.shape[1]
    first = np.zeros(len(x), bool)
    first[np.cumsum(counts) - counts] = True
    later = np.flatnonzero(~first)
    a, b, share = truth[later - 1].astype(int), truth[later].astype(int), importance[later]
    seen = np.zeros((2, 2))
    np.add.at(seen, (a, b), share)
    params, m, v = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        weights, links = params[:width], params[width:].reshape(2, 2)
        good = x @ weights
        forward, backward = chains.passes(good, links)
        total = np.logaddexp.reduce(forward + backward, axis=1)
        p = np.exp(forward[:, 1] + backward[:, 1] - total)
        emit = np.stack([np.zeros_like(good), good], axis=1)
        pair = np.exp(forward[later - 1][:, :, None] + links + (emit[later] + backward[later])[:, None, :]
                      - total[later][:, None, None])
        slope = np.concatenate([x.T @ ((truth - p) * importance),
                                (seen - np.tensordot(share, pair, 1)).ravel()]) / len(counts)
        slope -= penalty * params
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        params = params + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(params[:width], params[width:].reshape(2, 2))


def quality(text: Column | str, model: QualityModel) -> Column:
    """Score a text column: score 0 (bad) to 1 (good), n_lines and n_bad_lines.

    Blank lines don't count; a null, empty or blank text is scored as one empty line.
    """
    return text_function(model.score, RESULT)(text)
