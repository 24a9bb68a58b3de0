"""Passages of benchmark items inside documents, found by one Aho-Corasick automaton.

Texts and items are reduced to lower-cased words. Every run of ``window`` item words that occurs in
a document marks those words as hit. Item words are cut into blocks of half a window, so any window
holds a whole block: the automaton knows the blocks, which are as long together as the items
themselves, and each block found is extended word by word to both sides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType)

from playmaker.llm.batches import text_function
from playmaker.operators.stage import materialize

#: Every byte as it counts for words: A-Z in lower case, other ASCII but letters and digits a space.
FOLDED = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(rb"[^ ]+")
RESULT = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("passages", ArrayType(StructType([StructField("start", IntegerType()),
                                                  StructField("end", IntegerType())]))),
    StructField("runs", ArrayType(StructType([StructField("first", IntegerType()),
                                              StructField("last", IntegerType())])))])


def folded(text: str | None) -> bytes:
    """The UTF-8 text with each byte replaced as in ``FOLDED``; places stay the same."""
    return (text or "").encode("utf-8", "replace").translate(FOLDED)


class BenchmarkIndex:
    """The automaton over the items' word blocks. It is built when first used in a task."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.names = [str(name) for name, _ in items]
        self.items = [folded(text).split() for _, text in items]
        self.automaton = None

    def build(self) -> None:
        places: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        half = self.window // 2
        for item, words in enumerate(self.items):
            if len(words) < self.window:
                if words:
                    places[b" ".join(words)].append((item, 0))
                continue
            for at in range(0, len(words) - half + 1, half):
                places[b" ".join(words[at:at + half])].append((item, at))
        self.automaton = ahocorasick.Automaton()
        for block, found in places.items():
            self.automaton.add_word(f" {block.decode('latin-1')} ", (len(block) + 1, found))
        if places:
            self.automaton.make_automaton()

    def runs(self, words: list[bytes], joined: str) -> list[tuple[int, int, int]]:
        """Runs of document words that hold windows: first word, word after the last, item."""
        if not len(self.automaton):
            return []
        starts, found, reached = None, [], {}
        for end, (size, places) in self.automaton.iter(joined):
            if starts is None:
                starts = np.cumsum([1, *(len(w) + 1 for w in words)])
            at = int(np.searchsorted(starts, end - size))
            for item, block in places:
                own, shift = self.items[item], at - block
                if reached.get((item, shift), 0) > at:
                    continue
                low, high = at, at
                while low > 0 and low > shift and words[low - 1] == own[low - 1 - shift]:
                    low -= 1
                while high < len(words) and high - shift < len(own) and words[high] == own[high - shift]:
                    high += 1
                reached[item, shift] = high
                if high - low >= min(self.window, len(own)):
                    found.append((low, high, item))
        return found

    def scan(self, text: str | None) -> tuple[int, int, list[str], list[tuple[int, int]], list[tuple[int, int]]]:
        flat = folded(text)
        words = flat.split()
        found = self.runs(words, f" {b' '.join(words).decode('latin-1')} ")
        if not found:
            return len(words), 0, [], [], []
        merged: list[list[int]] = []
        for low, high, _ in sorted(found):
            if merged and low <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], high)
            else:
                merged.append([low, high])
        spans = [m.span() for m in WORD.finditer(flat)]
        # From bytes to characters of the original: continuation bytes don't start a character.
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        passages = [(int(chars[spans[a][0]]), int(chars[spans[b - 1][1]])) for a, b in merged]
        return (len(words), sum(b - a for a, b in merged),
                sorted({self.names[item] for _, _, item in found}), passages, [(a, b - 1) for a, b in merged])

    def scan_all(self, texts: list[str | None]) -> list[tuple]:
        if self.automaton is None:
            self.build()
        return [self.scan(text) for text in texts]


def benchmark_parts(benchmark: DataFrame, window: int = 10, max_chars: int = 50_000_000) -> Iterator[BenchmarkIndex]:
    """Index a benchmark table (item_id, text) in as many parts as its length asks for, one at a time.

    An index goes to every task, so each part has at most ``max_chars`` characters beside its longest item.
    Items without words are left out; one of fewer words than a window is a window of its own. A table
    without items gives one empty index.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    count = 1
    while True:
        part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
        chars = F.length("text")
        beside = items.groupBy(part.alias("part")).agg((F.sum(chars) - F.max(chars)).alias("chars"))
        if (beside.agg(F.max("chars")).first()[0] or 0) <= max_chars:
            break
        count *= 2
    for number in range(count):
        rows = items.filter(part == number).collect()
        if rows or count == 1:
            yield BenchmarkIndex([(r["item_id"], r["text"]) for r in rows], window)


def contamination(text: Column | str, index: BenchmarkIndex) -> Column:
    """Scan a text column: n_words, n_hit, the items found and the passages hit.

    Passages are character ranges of the original text. A null or empty text has no words.
    """
    return text_function(index.scan_all, RESULT)(text)


def either(one: Column, other: Column) -> Column:
    """What two parts of a benchmark found in the same text, together; passages of different parts may overlap."""
    both = lambda field: F.array_sort(F.array_distinct(F.concat(one[field], other[field])))
    words = F.flatten(F.transform(both("runs"), lambda run: F.sequence(run["first"], run["last"])))
    return F.struct(one["n_words"].alias("n_words"), F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
                    both("items").alias("items"), both("passages").alias("passages"), both("runs").alias("runs"))


def leaks(documents: DataFrame, benchmark: DataFrame, carry: Column, window: int = 10,
          max_chars: int = 50_000_000) -> DataFrame:
    """Scan the ``text`` of all documents for a benchmark of any size: carry, found (as ``contamination``).

    A benchmark too long for one index is scanned for part by part, and the finds are put together. Repeated
    documents each get their own row, and ``carry`` keeps columns of any name apart from the result.
    """
    parts = benchmark_parts(benchmark, window, max_chars)
    rows = documents.select(carry.alias("carry"), "text", contamination("text", next(parts)).alias("found"))
    for index in parts:
        # Written in between, so that no task holds two automata at once.
        rows = materialize(rows, "benchmark-part").withColumn("more", contamination("text", index))
        rows = rows.select("carry", "text", either(F.col("found"), F.col("more")).alias("found"))
    return rows.select("carry", "found")
