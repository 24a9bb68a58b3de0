"""The language of a text by kernels over the letter sequences it contains.

Two passages are alike if they share many distinct sequences of one, two or three bytes of their
lower-cased letters. A bounded set of landmark passages (Nyström's method) stands in for all
training passages, and kernel ridge regression separates each language from the others. Scoring is
two matrix products over all passages of a batch; a document gets the mean of its passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from playmaker.llm.batches import pieces, text_function

NO_LETTER = regex.compile(r"\P{L}+")
#: Hashed sequences that a passage is described by, and the length of a passage in bytes.
SEQUENCES = 4096
PASSAGE = 1500
UNKNOWN = "und"
RESULT = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def letters(text: str | None) -> bytes:
    """The words of a text in lower case with single spaces around them; empty without letters."""
    plain = NO_LETTER.sub(" ", (text or "").lower()).strip()
    return f" {plain} ".encode("utf-8", "replace") if plain else b""


def presence(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row for each passage with a 1 for every sequence in it, and the passages per text.

    Texts are cut evenly into passages of about ``PASSAGE`` bytes. An empty text has none.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.where(sizes > 0, np.maximum(1, np.round(sizes / PASSAGE)), 0).astype(np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.cumsum(counts) - counts, sizes) + place * np.repeat(counts, sizes) // np.repeat(sizes, sizes)
    found = np.zeros((int(counts.sum()), SEQUENCES), np.float32)
    code = np.zeros(len(data), np.uint32)
    for n in range(3):
        # The sequence that ends here; at a text's start it is shorter, so no two texts mix.
        code = data + np.concatenate([np.zeros(1, np.uint32), code[:-1]])[:len(data)] * np.uint32(0x01000193) + np.uint32(n)
        here = place >= n
        found[row[here], (code[here] * np.uint32(0x9E3779B1)) >> np.uint32(20)] = 1
    return found, counts


def normalised(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        found, counts = presence([letters(t) for t in texts])
        out = [(UNKNOWN, 0.0)] * len(texts)
        some = np.flatnonzero(counts)
        if not len(some) or not self.languages:
            return out
        scores = normalised(found) @ self.landmarks.T @ self.weights
        first = (np.cumsum(counts) - counts)[some]
        mean = np.add.reduceat(scores, first) / counts[some][:, None]
        best = mean.argmax(axis=1)
        sure = np.clip((mean.max(axis=1) + 1) / 2, 0, 1)
        for i, lang, score in zip(some.tolist(), best.tolist(), sure.tolist()):
            out[i] = (self.languages[lang], score)
        return out


def fit(sample: DataFrame, landmarks: int = 256, per_text: int = 3, ridge: float = 1e-2) -> LanguageModel:
    """Learn from texts labelled with their language.

    At most ``per_text`` passages of each text, spread evenly, go to the driver, so the number of
    rows of the sample bounds them. Landmarks are taken from each language in turn.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column("label").to_pylist(), 0
            for part in pieces(batch.column("text")):
                found, counts = presence([letters(t) for t in part])
                first = np.cumsum(counts) - counts
                rows = [(labels[at + i], np.packbits(found[f + j * n // min(n, per_text)] > 0).tobytes())
                        for i, (f, n) in enumerate(zip(first.tolist(), counts.tolist()))
                        for j in range(min(n, per_text))]
                at += len(part)
                yield pa.record_batch({"label": pa.array([r[0] for r in rows], pa.string()),
                                       "bits": pa.array([r[1] for r in rows], pa.binary())})

    rows = sorted((r["label"], bytes(r["bits"])) for r in
                  sample.select("text", "label").mapInArrow(describe, "label string, bits binary").collect())
    languages = sorted({label for label, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, SEQUENCES), np.float32), np.zeros((0, 0), np.float32))
    x = normalised(np.unpackbits(np.frombuffer(b"".join(b for _, b in rows), np.uint8)
                                 .reshape(len(rows), -1), axis=1).astype(np.float32))
    which = np.array([languages.index(label) for label, _ in rows])
    chance = np.random.default_rng(7)
    share = -(-landmarks // len(languages))
    chosen = np.concatenate([chance.permutation(np.flatnonzero(which == k))[:share] for k in range(len(languages))])
    marks = x[chosen]
    # With K the landmarks' own kernel, K^-1/2 turns likenesses to them into coordinates.
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    inverse_root = vectors * (1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    z = (x @ marks.T) @ inverse_root
    target = np.where(which[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    importance = (1 / np.bincount(which, minlength=len(languages)))[which][:, None] / len(languages)
    weights = np.linalg.solve(z.T @ (z * importance) + ridge / len(marks) * np.eye(len(marks)), z.T @ (target * importance))
    return LanguageModel(languages, marks, (inverse_root @ weights).astype(np.float32))


def language(text: Column | str, model: LanguageModel) -> Column:
    """Predict a text column's language: lang (``und`` for a null or a text without letters), score."""
    return text_function(model.predict, RESULT)(text)
