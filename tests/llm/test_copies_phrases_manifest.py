"""Shingle duplicates, phrase collocations and the Merkle manifest against brute force, on made-up texts."""

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from playmaker.llm import collocations, manifest, minhash, queries

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, digest STRING, place INT, key STRING"


def documents(spark, rows):
    """Rows (doc_id, text, lang) as documents, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, None, 5, "x", 1, "y") for i, t, lang in rows], DOCS)


def groups_of(sets: dict, percent: int) -> dict:
    """The smallest key reachable from each over pairs of similar sets."""
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_shingle_groups_equal_brute_force(spark):
    chance = random.Random(3)
    word = lambda: "".join(chance.choices("abcde", k=5))
    texts = [None, "", " \n", "a b", "A  b", "b a", "a", "a b c", "a b c a b c"]
    for _ in range(12):
        base = [word() for _ in range(chance.randint(30, 120))]
        texts.append(" ".join(base))
        for _ in range(12):  # copies of copies with more and more changes, on both sides of the limit
            base = list(base) if chance.random() < 0.7 else texts[-1].split()
            base[chance.randrange(len(base))] = word()
            texts.append(" ".join(base).upper())
    texts += texts[-5:]
    sets = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[at:at + 3]) for at in range(max(1, len(words) - 2))} if words else set()
    found = minhash.near_duplicates(documents(spark, [(i, t, None) for i, t in enumerate(texts)]), shingle=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_of(sets, 85)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_shingle_groups_of_odd_documents(spark):
    rows = [(7, "a b c d", None), (7, "a b c d", None), (None, "a b c d", None), (None, "alone here", None), (None, None, None)]
    found = minhash.near_duplicates(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(7, 7): 2, (None, 7): 1, (None, None): 2}
    assert minhash.near_duplicates(documents(spark, [])).count() == 0


def test_texts_with_too_many_shingles_of_their_own_are_not_compared(spark):
    # Made-up copies of one text: the same 12% is replaced in each, so they look alike but none is similar enough.
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join([*(f"own{n}x{i}" for i in range(36)), *base[36:]]) for n in range(20)]
    texts.append(texts[0].replace("w299", "end"))  # and one that is similar to the first
    rows = []
    for n, text in enumerate(texts):
        size, _, bands, sketch = minhash.signed(text, 3)
        rows.append((n, n, size, [int(x) for x in bands], [int(x) for x in sketch], minhash.shingle_set(text, 3).view(np.int64).tolist()))
    nodes = spark.createDataFrame(rows, "node BIGINT, component BIGINT, size BIGINT, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>, shingles ARRAY<BIGINT>")
    placed = nodes.selectExpr("explode(bands) key", "node", "component", "size", "sketch")
    pairs = minhash.still_apart(placed, nodes.select("node", "shingles"), 85)
    assert [tuple(r) for r in pairs.collect()] == [(0, 20)]


def expected_phrases(rows, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in kept.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, _, left, right = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    chance = random.Random(8)
    vocabulary = ["New", "york", "city", "é", "the", "of", "big\xa0apple", "a-b", "zz", "\x0b"]
    rows = [(i, "".join(chance.choice(vocabulary) + chance.choice([" ", " ", "  ", "\t", ", ", "\n", " "]) for _ in range(60)),
             chance.choice(["en", "de", None])) for i in range(60)]
    rows += [(100 + i, "once upon a time there. once upon a time", "en") for i in range(9)] + [(None, None, "en"), (200, "", "fr")]
    found = collocations.collocations(documents(spark, rows), min_count=12, top=40)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, 12, 40)
    assert collocations.collocations(documents(spark, [])).count() == 0


def test_summaries_keep_all_frequent_keys():
    chance = np.random.default_rng(5)
    stream = np.concatenate([np.repeat(np.arange(40, dtype=np.uint64), 50), chance.integers(100, 2 ** 40, 30_000, np.uint64)])
    chance.shuffle(stream)
    exact = dict(zip(*np.unique(stream, return_counts=True)))
    summary = collocations.Summary(len(stream) // 50 + 1)
    for part in np.array_split(stream, 60):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    held = dict(zip(summary.keys, summary.counts))
    assert 0 < summary.missed < 50
    assert all(n - summary.missed <= held.get(key, 0) <= n for key, n in exact.items())
    assert set(range(40)) <= set(summary.keys.tolist())


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        out += [node for i, node in enumerate(level) if i // 8 == at // 8 and i != at]
        at //= 8
    return out


def test_blocks_hold_each_node_once():
    for levels in range(1, 6):
        held = [manifest.address(depth, np.arange(8 ** depth), levels) for depth in range(levels)]
        assert sorted(np.concatenate(held)) == list(range(manifest.slots(levels)))
    # The upper half comes first, then each subtree below it in one stretch.
    assert manifest.address(2, np.arange(2), 4).tolist() == [9, 18] and manifest.address(3, np.array([0, 8]), 4).tolist() == [10, 19]


@pytest.mark.parametrize("lift", [1, 2, manifest.LIFT])
def test_manifest_equals_brute_force(spark, tmp_path, lift):
    sizes = {None: 1, "de": 8, "en": 700, "é": 9, "fr": 65}
    rows = [(i, chance, lang) for i, (lang, chance) in enumerate(
        (lang, random.Random(n).choice(["Small text", "no capitals", "", None, "Ünïcode"])) for lang, size in sizes.items() for n in range(size))]
    random.Random(1).shuffle(rows)
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {i: hashed(*map(field, (i, None, lang, 5, text))) for i, text, lang in rows}
    trees = {lang: sorted(i for i, _, own in rows if own == lang) for lang in sizes}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    levels = {lang: climb([leaf[i] for i in ids]) for lang, ids in trees.items()}
    upper = climb([levels[lang][-1][0] for lang in order])
    found = {r.doc_id: r for r in queries.manifest_audit(spark, str(tmp_path), lift).collect()}
    assert len(found) == len(rows)
    for i, text, lang in rows:
        proof = siblings(levels[lang], trees[lang].index(i)) + siblings(upper, order.index(lang))
        row = found[i]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf[i], levels[lang][-1][0], upper[-1][0], hashed(*proof))
        changed = zlib.crc32(str(i).encode()) % 3 == 0 and bool(re.search("[A-Z]", text or ""))
        assert row.verified == (not changed) and (row.folded_root == row.root) == row.verified


def test_manifest_of_odd_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert queries.manifest_audit(spark, f"{tmp_path}/none").count() == 0
    documents(spark, [(None, "a", "x"), (3, "b", "x"), (3, "b", "x")]).write.parquet(f"{tmp_path}/odd/documents.parquet")
    assert queries.manifest_audit(spark, f"{tmp_path}/odd").filter("verified").count() == 3
