"""The text methods against brute-force versions, published libraries and exact round trips.

All texts, the insults among them, are made up for these tests.
"""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from playmaker.llm import decontamination, language, licences, quality, simhash, toxicity
from playmaker.llm.bpe import BytePairCodec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n\t ", "a", "é漢 😀", "x" * 5000, "a b " * 3000]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return BytePairCodec(file.read()), Tokenizer.from_file(path)


def test_tokens_equal_the_library(tokenizer):
    codec, library = tokenizer
    chance = random.Random(3)
    letters = "ab '\n\t\x1c\x85\xa0 ​\x00é漢😀٣½'sll're  \r_#!<|>"
    texts = ["", "<|endoftext|>", "a<|endoftext|> b <|endof", "aaaaaaa" * 40, " " * 99, "one two  three\n four "]
    texts += ["".join(chance.choices(letters, k=chance.randint(1, 50))) for _ in range(3000)]
    for text, ids, known in zip(texts, codec.encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == known.ids
        assert codec.decode(ids) == text
    assert codec.encode([None])[0].tolist() == []
    broken = np.array(codec.encode(["é"])[0][:1])
    assert codec.decode(codec.byte_ids[[195]]) == "�" and len(broken)


def test_benchmark_windows_equal_brute_force():
    chance = random.Random(5)
    text = lambda n: " ".join(chance.choices(["Ab", "c", "dé", "e-f", "g"], k=n))
    items = [(1, text(14)), (1, text(12)), (2, text(10)), ("x", "c g c"), (3, None), (4, "!"), (5, "c " * 15)]
    texts = [*ODD, *(text(200) for _ in range(60)), "Start. " + items[0][1].upper() + "—end", "c " * 40]
    got = decontamination.BenchmarkIndex(items, 10).scan_all(texts)
    for source, found in zip(texts, got):
        own, hit, names = words(source), set(), set()
        for name, item in items:
            parts = words(item)
            size = min(10, len(parts))
            windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        assert found[:3] == (len(own), len(hit), sorted(names))
        assert sum(len(words(source[a:b])) for a, b in found[3]) == len(hit)
    assert decontamination.BenchmarkIndex([], 10).scan_all(["a"]) == [(1, 0, [], [], [])]


def test_licence_phrases_and_changed_notices():
    scanner = licences.LicenceScanner()
    chance = random.Random(6)
    parts = sorted({w for p in licences.PHRASES for w in p.split()})
    texts = [*ODD, "Under THE mit-license; cc by nc by nc", *(" ".join(chance.choices(parts, k=300)) for _ in range(40)),
             "Licensed under the Apache License, Version 2.0."]
    for text in texts:
        own, found = words(text), scanner.scan(text)
        places = sorted(i for p in licences.PHRASES for i in range(len(own)) if own[i:i + len(p.split())] == p.split())
        assert (found[0], found[1]) == (len(own), places)
    notice = licences.NOTICES[0][1].replace("free of charge", "for a fee")
    assert scanner.scan(f"Foo bar. {notice}. Baz")[3] == ["mit"]
    assert scanner.scan("the terms of this software are such that you may use it")[3] == []


def test_parts_of_licence_texts():
    scanner, texts = licences.LicenceScanner(), dict(licences.whole_texts())
    labels = lambda text: scanner.scan(text)[3]
    assert {name: labels(text) for name, text in texts.items()} == {name: [name] for name in texts}
    assert labels(texts["mit"][texts["mit"].index("THE SOFTWARE IS"):]) == ["mit"]
    assert labels(texts["bsd"][texts["bsd"].index("THIS SOFTWARE IS"):]) == ["bsd"]
    notice = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by"
    assert [labels("This program is free software: " + notice.format(kind)) for kind in ("", "Lesser ", "Affero ")] \
        == [["gpl"], ["lgpl"], ["agpl"]]


def test_fingerprint_equals_its_definition():
    for text in [*ODD, "One two THREE four five", "É b\x0bc\x1cd e"]:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        size = min(3, len(own))
        hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + size]), 42) for i in range(len(own) - size + 1)] if own else []
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) & (1 << 64) - 1 == bits


def test_maximal_segments_equal_brute_force():
    chance = random.Random(8)
    for _ in range(200):
        scores = [chance.choice([-1.0, -1.0, 2.5, 4.0]) for _ in range(chance.randint(1, 25))]
        found = toxicity.maximal_segments([(i, s) for i, s in enumerate(scores) if s > 0], 1.0)

        def best(low, high):
            """The best segment, the shortest and first of equals, then the same to its left and right."""
            top = max(((sum(scores[a:b + 1]), a - b, -a, a, b) for a in range(low, high) for b in range(a, high)), default=None)
            if not top or top[0] <= 0:
                return []
            return [*best(low, top[3]), (top[3], top[4], top[0]), *best(top[4] + 1, high)]

        assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in best(0, len(scores))))
        assert all(scores[a] > 0 and scores[b] > 0 and s == pytest.approx(sum(scores[a:b + 1])) for a, b, s in found)


def test_chain_marginals_equal_enumeration():
    chance = np.random.default_rng(2)
    good, links = chance.normal(size=6), chance.normal(size=(2, 2))
    expected, at = [], 0
    for n in (4, 1, 1):
        total, marked = 0.0, np.zeros(n)
        for state in range(2 ** n):
            s = [state >> i & 1 for i in range(n)]
            weight = np.exp(sum(good[at + i] for i in range(n) if s[i]) + sum(links[a, b] for a, b in zip(s, s[1:])))
            total, marked = total + weight, marked + weight * np.array(s)
        expected += (marked / total).tolist()
        at += n
    assert quality.Chains(np.array([4, 1, 1])).marginals(good, links) == pytest.approx(expected)


def test_odd_texts_have_defined_scores():
    model = quality.QualityModel(np.zeros(3 * quality.N_FEATURES), np.zeros((2, 2)))
    assert all(0 <= score <= 1 for score, _, _ in model.score(ODD))
    mean = toxicity.ToxicityModel({"rotter": 6.0}, 0.1, 1.7, 1e-3, 0.02)
    assert mean.score(None)[:3] == (0.0, 1.0, 0) and mean.score("You ROTTER, you")[3][0][:2] == (4, 10)
    empty = language.LanguageModel([], np.zeros((0, language.SEQUENCES)), np.zeros((0, 0)))
    assert {lang for lang, _ in empty.predict(ODD)} == {"und"}
