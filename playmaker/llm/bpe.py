"""Byte-level BPE encoding and decoding with a published vocabulary, many words at a time.

The distinct words of a batch lie end to end in one flat array of symbols. In every round the rank of
each neighbouring pair is found by binary search in the sorted pairs of the vocabulary, and each word
merges the pair of its lowest rank, until no word has a known pair. Texts are then put together from
their words' ids. Words met before in a task are remembered.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from playmaker.llm.batches import text_function

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words and text parts a task remembers before it starts afresh.
REMEMBERED = 1_500_000
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter to byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` with these starts and sizes, end to end."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class BytePairCodec:
    """Encodes and decodes as the vocabulary file's own library does, special tokens in texts included."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the content of a tokenizer file (JSON) with a byte-level BPE model."""
        file = json.loads(vocabulary)
        letters, ids = byte_letters(), file["model"]["vocab"]
        tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()
                  if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        tokens |= {i: text.encode() for text, i in self.special.items()}
        by_id = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_sizes = np.array(list(map(len, by_id)), np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.byte_ids = np.array([ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        self.base = len(by_id)
        keys = np.array([ids[a] * self.base + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.split = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.forget()

    def forget(self) -> None:
        """Start with the special tokens as the only known pieces."""
        self.known: dict[str, int] = {text: i for i, text in enumerate(self.special)}
        self.spaced: dict[str, int] = {}
        self.ids = np.array(list(self.special.values()), np.int64)
        self.sizes = np.ones(len(self.special), np.int64)
        self.starts = np.arange(len(self.special))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words end to end, and how many each word has. No word is empty."""
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbols, done_owner = [], []
        while len(symbols):
            keys = symbols[:-1] * self.base + symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            rank = np.where((self.pairs[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(first, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            over = lowest == NO_RANK
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            # Equal pairs that overlap, as in "aaa", merge from the left: every second of such a row.
            hit = (rank == lowest) & ~over
            index = np.arange(len(hit))
            row = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), index, 0))
            hit &= (index - row) % 2 == 0
            symbols = np.where(hit, self.merged[np.where(hit, rank, 0)], symbols)
            keep = ~over & ~np.append(False, hit[:-1])
            symbols, owner = symbols[keep], owner[keep]
        symbols, owner = np.concatenate(done_symbols), np.concatenate(done_owner)
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def words(self, text: str) -> list[str]:
        if not self.split or not any(s in text for s in self.special):
            return WORDS.findall(text)
        return [w for part in self.split.split(text)
                for w in ([part] if part in self.special else WORDS.findall(part))]

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> range:
        """Remember token lists that lie end to end; returns their numbers."""
        first = len(self.sizes)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])
        return range(first, len(self.sizes))

    def numbers(self, lists: list[list[str]]) -> list[np.ndarray]:
        """The numbers under which the words of each list are remembered; new words are encoded first."""
        new = list(set().union(*lists).difference(self.known))
        if new:
            self.known.update(zip(new, self.add(*self.merge([w.encode("utf-8", "replace") for w in new]))))
        return [np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)) for words in lists]

    def learn_spaced(self, parts: list[str]) -> None:
        """Encode text parts as they stand after a space, and remember each as a whole.

        No part holds a space or has white space at its ends, so just their first words begin with one.
        """
        words = WORDS.findall(" " + " ".join(parts))
        at, = self.numbers([words])
        first = np.flatnonzero(np.fromiter((w[0] == " " for w in words), bool, len(words)))
        sizes = np.add.reduceat(self.sizes[at], first)
        self.spaced.update(zip(parts, self.add(gather(self.ids, self.starts[at], self.sizes[at]), sizes)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text; a null text is an empty one.

        No token reaches over a space between two characters that aren't white space. Texts with no
        other spaces are cut there, which is much faster than finding each word.
        """
        if len(self.known) + len(self.spaced) > REMEMBERED:
            self.forget()
        cut = [(text or "").split(" ") for text in texts]
        new = set().union(*(parts[1:] for parts in cut)).difference(self.spaced)
        odd = {part for part in new if not part or part[0].isspace() or part[-1].isspace()}
        marked = [any(s in (text or "") for s in self.special) for text in texts]
        if any(marked):
            odd |= {part for part in new if any(s in part for s in self.special)}
        usual = list(new - odd)
        if usual:
            self.learn_spaced(usual)
        plain = [parts[0] and not special and not parts[0][-1].isspace() and (not odd or odd.isdisjoint(parts[1:]))
                 for parts, special in zip(cut, marked)]
        begin = self.numbers([self.words(parts[0] if whole else text or "")
                              for text, parts, whole in zip(texts, cut, plain)])
        out = []
        for parts, whole, at in zip(cut, plain, begin):
            if whole:
                rest = np.fromiter(map(self.spaced.__getitem__, parts[1:]), np.int64, len(parts) - 1)
                at = np.concatenate([at, rest])
            out.append(gather(self.ids, self.starts[at], self.sizes[at]))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes().decode("utf-8", "replace")


def encode(text: Column | str, codec: BytePairCodec) -> Column:
    """Token ids of a text column as an array; a null or empty text has none."""
    returns = StructType([StructField("ids", ArrayType(IntegerType()))])
    return text_function(lambda texts: [(ids.astype(np.int32),) for ids in codec.encode(texts)], returns)(text)["ids"]


def round_trip(text: Column | str, codec: BytePairCodec,
               summarise: Callable[[np.ndarray, str], tuple], returns: StructType) -> Column:
    """Encode and decode a text column, and keep what ``summarise(ids, decoded)`` returns of each text.

    For jobs that need counts or digests of very long token lists but not the lists themselves.
    """
    return text_function(lambda texts: [summarise(ids, codec.decode(ids)) for ids in codec.encode(texts)], returns)(text)


def decode(ids: Column | str, codec: BytePairCodec) -> Column:
    """The text of a column of token ids; null for null."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if row is None else codec.decode(np.array(row, np.int64))
                            for row in batch.to_pylist()], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, StringType())(ids)
