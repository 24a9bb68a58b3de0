"""Pseudo-likelihood of documents under a small masked language model.

A network predicts each word from the two words before and the two after it: first its class, then the
word within the class. The log-probabilities of
all words of a text, each given its surroundings, add up to its score: odd texts score low. The model
is trained in numpy, inside Spark tasks, over the whole corpus: every task walks through its own
documents, and the tasks' parameters are averaged by how many words they saw. What surrounds a word
never includes the word itself, so every word can be learned from without hiding it first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from playmaker.llm.batches import pieces, text_function
from playmaker.llm.samples import fold
from playmaker.operators.stage import materialize

WIDTH = 16
#: Outputs come in classes. A word's class is predicted first, then its output among those of the class.
CLASSES, MEMBERS = 64, 64
OUTPUTS = CLASSES * MEMBERS
#: So many of the most frequent words have an output each; the others share what is left, dealt by hash.
OWN = 3 * OUTPUTS // 4
SHARED = OUTPUTS - OWN
AROUND = (-2, -1, 1, 2)
#: A word's surroundings have a vector for each output, and one for places beyond the text.
PAD = OUTPUTS
#: Options to predict: the classes, then the outputs of each class.
OPTIONS = CLASSES + OUTPUTS
#: Rows of the parameter matrix: word vectors, options, their biases, and what each place weighs.
ROWS = OUTPUTS + 1 + OPTIONS + OPTIONS // WIDTH + len(AROUND)
REMEMBERED = 1_000_000
#: Sums over options are matrix products, which are faster.
ONES = np.ones(CLASSES, np.float32)
READ = StructType([StructField("n_tokens", LongType()), StructField("log_likelihood", DoubleType()),
                   StructField("shared", ArrayType(LongType()))])


class Words:
    """The ids of the words of texts, 64-bit hashes, remembered within a task."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the number of words of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [(text or "").split() for text in texts]
        new = set().union(*words).difference(self.known)
        digests = np.array([xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) for word in new], np.uint64)
        self.known.update(zip(new, digests.view(np.int64).tolist()))
        sizes = np.array(list(map(len, words)), np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, int(sizes.sum())), sizes

    def encoded(self, texts: list[str | None]) -> list[tuple[bytes]]:
        """The ids of each text's words as bytes, eight a word."""
        ids, sizes = self.of(texts)
        raw, ends = ids.tobytes(), (8 * np.cumsum(sizes)).tolist()
        return [(raw[a:b],) for a, b in zip([0, *ends], ends)]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encoded texts as ``Words.of`` gives them: all ids end to end, and the number of words of each text."""
    return np.frombuffer(b"".join(texts), np.int64), np.array(list(map(len, texts)), np.int64) // 8


def in_classes(target: np.ndarray) -> np.ndarray:
    """The order that puts outputs of the same class together."""
    return np.argsort((target // MEMBERS).astype(np.uint8), kind="stable")


def with_ones(hidden: np.ndarray) -> np.ndarray:
    """A last column of ones, which meets the biases."""
    return np.column_stack([hidden, np.ones(len(hidden), np.float32)])


@dataclass
class Network:
    """params: one matrix with all parameters. own: ids of the words with an output of their own, in
    order. output: their outputs. held: how many words of the corpus share each output, 1 where none
    do. seen: words learned from."""

    params: np.ndarray
    own: np.ndarray
    output: np.ndarray
    held: np.ndarray
    seen: int = 0
    words: Words = field(default_factory=Words, repr=False)

    def parts(self, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        a, b, c = OUTPUTS + 1, OUTPUTS + 1 + OPTIONS, ROWS - len(AROUND)
        return of[:a], of[a:b], of[b:c].reshape(-1), of[c:]

    def outputs(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The output of each word, and whether it shares it with others."""
        at = np.minimum(np.searchsorted(self.own, ids), len(self.own) - 1)
        shared = self.own[at] != ids
        return np.where(shared, numbered(OWN + ids % SHARED), self.output[at]), shared

    def surroundings(self, target: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each word the outputs of the words around it; none reach into another text."""
        reach = max(AROUND)
        text = np.repeat(np.arange(len(sizes)), sizes)
        padded = np.full(len(target) + reach * (len(sizes) + 1), PAD)
        at = np.arange(len(target)) + reach * (text + 1)
        padded[at] = target
        return np.stack([padded[at + step] for step in AROUND], axis=1)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        vectors, _, _, places = self.parts(self.params)
        return np.tanh(sum((vectors * places[i]).take(around[:, i], axis=0) for i in range(len(AROUND))))

    def options(self) -> np.ndarray:
        """The vector of each option, with its bias as a last column."""
        _, outputs, biases, _ = self.parts(self.params)
        return np.column_stack([outputs, biases])

    def choices(self, target: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The choices that lead to outputs, which must be in order of classes: words that take part, their options, those taken."""
        group, member = np.divmod(target, MEMBERS)
        yield slice(0, len(target)), slice(0, CLASSES), group
        edges = np.searchsorted(group, np.arange(CLASSES + 1)).tolist()
        for first, start, end in zip(range(CLASSES, OPTIONS, MEMBERS), edges, edges[1:]):
            if start < end:
                yield slice(start, end), slice(first, first + MEMBERS), member[start:end]

    def likelihoods(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The log-probability of each word's output, given the words around it."""
        order = in_classes(target)
        inputs, every, likely = with_ones(self.hidden(around[order])), self.options(), np.zeros(len(target))
        for rows, options, taken in self.choices(target[order]):
            logits = inputs[rows] @ every[options].T
            logits -= logits.max()
            likely[rows] += logits[np.arange(len(taken)), taken]
            likely[rows] -= np.log(np.exp(logits, out=logits) @ ONES)
        out = np.empty_like(likely)
        out[order] = likely
        return out

    def read(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[int, float, np.ndarray]]:
        """Of each text: words, log-likelihood and the words that share an output, each taken as seen once in the corpus."""
        target, shared = self.outputs(ids)
        around = self.surroundings(target, sizes)
        likely = np.empty(len(ids))
        for at in range(0, len(ids), 16_384):
            likely[at:at + 16_384] = self.likelihoods(around[at:at + 16_384], target[at:at + 16_384])
        likely -= np.where(shared, np.log(self.held)[target], 0)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        totals = np.diff(np.concatenate([[0], np.cumsum(likely)])[edges])
        return [(n, total, ids[a:b][shared[a:b]]) for n, total, a, b in
                zip(sizes.tolist(), totals.tolist(), edges.tolist(), edges[1:].tolist())]

    def sharing(self, ids: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray]]:
        """The words of each text that share an output."""
        _, shared = self.outputs(ids)
        edges = [0, *np.cumsum(sizes).tolist()]
        return [(ids[a:b][shared[a:b]],) for a, b in zip(edges, edges[1:])]

    def score(self, texts: list[str | None]) -> list[tuple[int, float, float | None]]:
        """Words, log-likelihood and its mean, as ``read`` has them."""
        return [(n, total, total / n if n else None) for n, total, _ in self.read(*self.words.of(texts))]

    def slope(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """How the mean of the words' negative log-probabilities changes with each parameter."""
        vectors, _, _, places = self.parts(self.params)
        slope = np.zeros_like(self.params)
        d_vectors, d_outputs, d_biases, d_places = self.parts(slope)
        order = in_classes(target)
        around, target = around[order], target[order]
        hidden, every = self.hidden(around), self.options()
        inputs, d_every = with_ones(hidden), np.zeros_like(every)
        back, numbers = np.zeros_like(inputs), np.arange(len(target))
        for rows, options, taken in self.choices(target):
            known, those = inputs[rows], every[options]
            miss = known @ those.T
            miss -= miss.max()
            np.exp(miss, out=miss)
            miss /= (miss @ ONES)[:, None]
            miss[numbers[:len(taken)], taken] -= 1
            d_every[options] = miss.T @ known
            back[rows] += miss @ those
        d_outputs[:], d_biases[:] = d_every[:, :WIDTH], d_every[:, WIDTH]
        back = back[:, :WIDTH] * (1 - hidden ** 2)
        for i in range(len(AROUND)):
            # Words with the same neighbour are added up first.
            order = np.argsort(around[:, i].astype(np.uint16), kind="stable")
            own = around[order, i]
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            own, total = own[first], np.add.reduceat(back.take(order, axis=0), first, axis=0)
            d_vectors[own] += total * places[i]
            d_places[i] = (total * vectors[own]).sum(axis=0)
        slope /= len(target)
        return slope

    def learn(self, around: np.ndarray, target: np.ndarray, rate: float, squares: np.ndarray) -> None:
        """One step (Adagrad) on words given their surroundings."""
        slope = self.slope(around, target)
        squares += slope ** 2
        slope *= rate
        slope /= np.sqrt(squares) + 1e-6
        self.params -= slope


def numbered(rank: np.ndarray) -> np.ndarray:
    """Outputs by rank. Neighbours in frequency go to different classes, so that all are about as likely."""
    return rank % CLASSES * MEMBERS + rank // CLASSES


def word_ids(documents: DataFrame) -> DataFrame:
    """The texts of ``documents`` (doc_id, text) as ids of their words: row, doc_id, ids.

    Texts are split and hashed only here; counting, training and scoring all read this table. ``row`` tells
    documents with the same id apart. A null text has no words.
    """
    encoded = text_function(Words().encoded, StructType([StructField("ids", BinaryType())]))("text")
    return materialize(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", encoded.getField("ids").alias("ids")), "word-ids")


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the whole corpus, from its ``word_ids``: word, n. The table grows with the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch.column(0)):
                ids, n = np.unique(joined(part)[0], return_counts=True)
                yield pa.record_batch({"word": pa.array(ids), "n": pa.array(n)})

    counted = texts.select("ids").mapInArrow(count, "word bigint, n bigint")
    return materialize(counted.groupBy("word").agg(F.sum("n").alias("n")), "words")


def start(counts: DataFrame) -> Network:
    """An untrained network whose outputs follow the corpus: log shares start at the overall ones."""
    top = counts.orderBy(F.desc("n"), "word").limit(OWN).collect()
    own, often = np.array([r["word"] for r in top] or [0], np.int64), np.array([r["n"] for r in top] or [0])
    totals = np.zeros(OUTPUTS)
    for r in counts.groupBy(F.pmod("word", F.lit(SHARED)).alias("at")).agg(F.sum("n").alias("n")).collect():
        totals[OWN + r["at"]] = r["n"]
    np.subtract.at(totals, OWN + own % SHARED, often)
    totals[:len(own)] = often
    held = np.empty(OUTPUTS)
    held[numbered(np.arange(OUTPUTS))] = totals
    order = np.argsort(own)
    params = np.random.default_rng(11).normal(0, 0.1, (ROWS, WIDTH)).astype(np.float32)
    network = Network(params, own[order], numbered(order), np.maximum(held, 1))
    _, _, biases, places = network.parts(params)
    smooth = held + 0.5
    classes = smooth.reshape(CLASSES, MEMBERS).sum(axis=1)
    biases[:] = np.log(np.concatenate([classes / classes.sum(), smooth / np.repeat(classes, MEMBERS)]))
    places[:] = 1
    return network


def train_round(texts: DataFrame, network: Network, hide: float, rate: float, batch_words: int = 4096) -> Network:
    """Every task trains on its texts from the same start; returns the weighted mean of the results."""
    columns = [f"v{i}" for i in range(WIDTH)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(network, params=network.params.copy())
        squares, seen = np.full_like(own.params, 1e-4), 0
        for batch in batches:
            for part in pieces(batch.column(0)):
                ids, sizes = joined(part)
                target, _ = own.outputs(ids)
                # The choice of hidden words follows from the texts, so that a repeated task does the same.
                chosen = np.flatnonzero(np.random.default_rng([len(ids), int(target.sum())]).random(len(ids)) < hide)
                around, target = own.surroundings(target, sizes)[chosen], target[chosen]
                for at in range(0, len(chosen), batch_words):
                    own.learn(around[at:at + batch_words], target[at:at + batch_words], rate, squares)
                seen += len(chosen)
        if seen:
            yield pa.record_batch({"row": pa.array(np.arange(ROWS)), "seen": pa.array(np.full(ROWS, float(seen)))}
                                  | {c: pa.array(own.params[:, i].astype(np.float64) * seen) for i, c in enumerate(columns)})

    schema = "row bigint, seen double, " + ", ".join(f"{c} double" for c in columns)
    rows = texts.mapInArrow(train, schema).groupBy("row").agg(*(F.sum(c).alias(c) for c in ["seen", *columns])).collect()
    params = network.params.copy()
    seen = network.seen + int(max((r["seen"] for r in rows), default=0))
    for r in rows:
        params[r["row"]] = np.array([r[c] for c in columns]) / r["seen"]
    return replace(network, params=params, seen=seen)


def fit(texts: DataFrame, counts: DataFrame | None = None, rounds: int = 2, hide: float = 1.0, rate: float = 0.05) -> Network:
    """Train on all texts, given as ``word_ids``. ``counts``: their ``word_counts``, if at hand.

    Each round takes its own share of the documents, dealt by id, so every document is learned from
    once, and all its words are predicted; a ``hide`` below 1 predicts only that share of them. What the tasks send grows with the
    corpus, while the model, and what reaches the driver, has a fixed size.
    """
    network = start(word_counts(texts) if counts is None else counts)
    for turn in range(rounds):
        network = train_round(texts.filter(F.coalesce(fold("doc_id", rounds), F.lit(0)) == turn).select("ids"),
                              network, hide, rate)
    return network


def pseudo_likelihood(texts: DataFrame, network: Network, counts: DataFrame) -> DataFrame:
    """Score texts, given as ``word_ids``: doc_id, n_tokens, log_likelihood (summed) and per_token.

    Words that share an output are told apart by how often each occurs, from ``counts``; one that isn't
    there is taken as seen once. A null or blank text has no tokens, log-likelihood 0 and a null per_token.
    A very long text is scored whole, and repeated rows each get their own, equal score.
    """
    found = text_function(lambda part: network.read(*joined(part)), READ)("ids")
    found = materialize(texts.select("row", "doc_id", found.alias("found")).select("row", "doc_id", "found.n_tokens", "found.log_likelihood"), "words-read")
    # Looked up again rather than stored, as they would take as much disk as the texts.
    shared = text_function(lambda part: network.sharing(*joined(part)), StructType([READ["shared"]]))("ids")
    often = (texts.select("row", F.explode(shared.getField("shared")).alias("word")).join(counts.filter("n > 1"), "word")
             .groupBy("row").agg(F.sum(F.log("n")).alias("often")))
    total = F.col("log_likelihood") + F.coalesce("often", F.lit(0.0))
    return found.join(often, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood"), F.when(F.col("n_tokens") > 0, total / F.col("n_tokens")).alias("per_token"))
