"""The corpus operators as Spark jobs on small tables with odd rows. All texts are made up."""

import random
import re
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from playmaker.llm import (decontamination, host_rules, language, language_model, quality, queries, samples, sharding,
                           simhash, toxicity)

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(chance: random.Random, n: int, letters: str = "abcdefg") -> str:
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 6))) for _ in range(n)) + "."


def test_groups_equal_brute_force(spark):
    chance = random.Random(1)
    prints = {chance.getrandbits(64) for _ in range(40)}
    for base in list(prints)[:4]:  # dense groups, and chains whose ends lie far apart
        for _ in range(60):
            prints.add(base ^ sum(1 << b for b in set(chance.choices(range(0, 64, 6), k=3))))
            base ^= (1 << chance.randrange(64)) | (1 << chance.randrange(64))
            prints.add(base)
    prints = sorted(prints)
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    nodes = spark.createDataFrame(signed, "node BIGINT, bits BIGINT")
    found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(nodes, 3)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == group


def test_all_pairs_within_eight_bits_meet(spark):
    chance, nodes = random.Random(3), []
    segments = [range(0, 12), range(12, 25), range(25, 38), range(38, 51), range(51, 64)]
    for i in range(60):
        bits = chance.getrandbits(63)
        counts = chance.sample([1, 1, 2, 2, 2], 5)
        flips = sum(1 << b for own, n in zip(segments, counts) for b in chance.sample([b for b in own if b < 63], n))
        nodes += [(2 * i, bits), (2 * i + 1, bits ^ flips)]
    links = simhash.near_links(spark.createDataFrame(nodes, "node BIGINT, bits BIGINT"), 8)
    assert {(r.a, r.b) for r in links.filter("a <> b").collect()} == {(2 * i + 1, 2 * i) for i in range(60)}


def test_groups_of_odd_documents(spark):
    rows = [(7, "a b c d"), (3, "A b  c d"), (None, "a b c d"), (5, None), (4, " "), (9, "other words here")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in found} == {7: 3, 3: 3, None: 3, 5: 4, 4: 4, 9: 9}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


@contextmanager
def no_broadcasts(spark):
    """Any table that Spark broadcasts inside the block is over the limit, and fails the query."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_near_duplicates_pass_no_table_through_the_driver(spark):
    rows = [(1, "a b c d"), (2, "A b c d"), (3, "something else here"), (4, None)]
    with no_broadcasts(spark):
        found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3, 4: 4}


def test_dropping_copies_passes_no_table_through_the_driver(spark):
    rows = [(1, "a b c d"), (2, "A b c d"), (3, "something else here")]
    with no_broadcasts(spark):
        kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]


@pytest.mark.parametrize("sizes", [[], [1], [100, 40, 3, 2, 2] + [1] * 53, [1000] + [3] * 300 + [1] * 1100])
def test_shards_are_even_and_keep_links(spark, sizes):
    rows = [(f"d{i}", g if n > 1 else None) for i, (g, n) in enumerate((g, n) for g, n in enumerate(sizes) for _ in range(n))]
    out = sharding.balanced_shards(spark.createDataFrame(rows, "key STRING, link BIGINT"), shards=4).collect()
    assert sorted(r.key for r in out) == sorted(k for k, _ in rows)
    held = Counter(r.shard for r in out)
    counts = [held[s] for s in range(4)]
    assert max(counts) - min(counts) <= 1
    assert sorted((r.shard, r.slot) for r in out) == [(s, i) for s in range(4) for i in range(counts[s])]
    shard, links = {r.key: r.shard for r in out}, dict(rows)
    for group, n in enumerate(sizes):
        if 1 < n < 10:
            assert len({shard[k] for k, g in links.items() if g == group}) == 1


def test_rule_counts_equal_brute_force(spark):
    chance = random.Random(4)
    texts = [None, "", " ", "a b", "a a a a", "a b c a b c", " x\ny\n\nx\n x", "é b\x0bé\x0c\n#|<", "a b a b a b x"]
    texts += ["".join(chance.choices("ab \n#", k=chance.randint(5, 90))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    for r in host_rules.with_counts(rows).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        phrases = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if phrases[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(r.counts) == (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")),
                                   len(lines) - len(set(lines)), len(covered)), repr(text)


def test_hosts_that_fail_take_their_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "x")] * 95 + [("bad", good)] * 5 + [("fine", good)] * 100 + [("small", "x"), ("small", good), (None, good)]
    out = host_rules.apply_rules(spark.createDataFrame(rows, "source STRING, text STRING"), "source", "source")
    kept = {(r.key, r.base_failed): r.kept for r in out.collect()}
    assert kept == {("bad", True): False, ("bad", False): False, ("fine", False): True, ("small", True): False,
                    ("small", False): True, (None, False): True}


def test_classifiers_learn(spark):
    chance = random.Random(9)
    mean = lambda i: prose(chance, 40) + (" you rotter, rotter" if i % 2 else "")
    model = toxicity.fit(spark.createDataFrame([(mean(i), i % 2) for i in range(200)], "text STRING, label INT"))
    assert model.score("what a rotter")[0] > 0.5 > model.score(prose(chance, 40))[0]
    poor = lambda i: "\n".join(prose(chance, 9) if i % 2 else "### $$$ ### BUY BUY BUY" for _ in range(4))
    judge = quality.fit(spark.createDataFrame([(poor(i), i % 2) for i in range(80)], "text STRING, label INT"), steps=40)
    (good, *_), (bad, *_) = judge.score([poor(1), poor(0)])
    assert good > 0.7 and bad < 0.3
    tongue = {"xx": "abcdefg", "yy": "efghijkl"}
    rows = [(prose(chance, 60, letters), name) for name, letters in tongue.items() for _ in range(40)]
    told = language.fit(spark.createDataFrame(rows, "text STRING, label STRING"))
    assert [lang for lang, _ in told.predict([prose(chance, 30, s) for s in tongue.values()])] == ["xx", "yy"]


def test_only_letters_tell_a_language():
    assert language.letters("½ ² Ⅷ ③ _ 7") == language.letters(None) == b""
    assert language.letters("Été_2 x") == " été x ".encode()


def test_rare_languages_are_learned_from(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'a b' text", "if(id % 5000 = 7, 'rare', if(id % 3 = 0, 'xx', 'yy')) lang")
    drawn = samples.labelled_sample(docs, docs, "lang", F.lit(True), 100, even=True)
    assert {r.label: r["count"] for r in drawn.groupBy("label").count().collect()} == {"rare": 4, "xx": 48, "yy": 48}


def test_likely_texts_score_higher(spark):
    rows = [(i, "the cat sat on the mat and the dog ran " * 20) for i in range(60)] + [(None, "the cat"), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    network = language_model.fit(language_model.word_ids(docs))
    assert network.seen == 60 * 200 + 2
    plain, mixed, empty = network.score(["the cat sat on the mat", "mat the the on sat cat", None])
    assert plain[1] > mixed[1] and plain[0] == 6 and empty == (0, 0.0, None)


def test_every_word_depends_on_its_neighbours(spark):
    pairs = [(f"left{i}", f"right{i}") for i in range(500)]
    text = " ".join(f"{a} {b}" for a, b in random.Random(2).sample(pairs * 4, 2000))
    docs = spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")
    network = language_model.fit(language_model.word_ids(docs))
    ids, sizes = network.words.of([text])
    target, _ = network.outputs(ids)
    squares = np.full_like(network.params, 1e-4)
    for _ in range(200):
        network.learn(network.surroundings(target, sizes), target, 0.1, squares)
    score = lambda shift: sum(total for _, total, _ in network.score(
        [f"{a} {pairs[i - shift][1]}" for i, (a, _) in enumerate(pairs)]))
    assert score(0) > score(1) + 2 * len(pairs)


def test_fit_learns_which_words_stand_together(spark):
    chance = random.Random(6)
    pairs = [(f"left{i}", f"right{i}") for i in range(10)]
    docs = [(i, " ".join(f"{a} {b}" for a, b in chance.choices(pairs, k=4000))) for i in range(40)]
    network = language_model.fit(language_model.word_ids(spark.createDataFrame(docs, "doc_id BIGINT, text STRING")))
    together, apart = network.score([" ".join(f"{a} {pairs[i - shift][1]}" for i, (a, _) in enumerate(pairs)) for shift in (0, 1)])
    assert together[1] > apart[1] + len(pairs)


def test_training_follows_the_slope_of_the_exact_probabilities():
    chance = np.random.default_rng(3)
    params = chance.normal(0, 0.5, (language_model.ROWS, language_model.WIDTH)).astype(np.float32)
    network = language_model.Network(params, np.array([0]), np.array([0]), np.ones(language_model.OUTPUTS))
    target = chance.integers(0, language_model.OUTPUTS, 12)
    around = network.surroundings(target, np.array([7, 0, 5]))
    vectors, outputs, biases, places = (part.astype(np.float64) for part in network.parts(params))

    def brute_force(word: int) -> float:
        hidden = np.tanh(sum(vectors[around[word, i]] * places[i] for i in range(4)))
        weights = np.exp(outputs @ hidden + biases)
        group = target[word] // language_model.MEMBERS
        classes = weights[:language_model.CLASSES]
        members = weights[language_model.CLASSES:].reshape(-1, language_model.MEMBERS)[group]
        return np.log(classes[group] / classes.sum() * members[target[word] % language_model.MEMBERS] / members.sum())

    assert network.likelihoods(around, target) == pytest.approx([brute_force(word) for word in range(12)], abs=1e-4)
    slope = network.slope(around, target)
    direction = slope / np.linalg.norm(slope)
    loss = lambda step: -replace(network, params=params + np.float32(step) * direction).likelihoods(around, target).mean()
    assert (loss(0.02) - loss(-0.02)) / 0.04 == pytest.approx(np.linalg.norm(slope), rel=0.01)


def test_rare_words_count_as_often_as_they_occur(spark, tmp_path):
    common = " ".join(f"common{i}" for i in range(4000))
    number = lambda word: xxhash.xxh64_intdigest(word.encode()) % 1024
    often, once = "rare0", next(w for w in (f"rare{i}" for i in range(1, 99_999)) if number(w) == number("rare0"))
    rows = enumerate([common] * 9 + [often] * 3 + [once])
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING").write.parquet(f"{tmp_path}/documents.parquet")
    score = {r.doc_id: r.log_likelihood for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert [score[9] - score[11], score[9] - score[12]] == pytest.approx([0, np.log(3)])


def test_long_benchmarks_are_scanned_for_in_parts(spark):
    chance = random.Random(8)
    items = [(f"item{i}", prose(chance, 14)) for i in range(12)] + [("item0", prose(chance, 12)), ("none", None)]
    texts = [f"{prose(chance, 5)} {items[i][1]} {items[i + 1][1]}" for i in range(12)] + [prose(chance, 50), "", None]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame(items, "item_id STRING, text STRING")
    assert len(list(decontamination.benchmark_parts(benchmark, max_chars=200))) > 2
    whole, parts = (sorted(decontamination.leaks(docs, benchmark, F.col("doc_id"), max_chars=size)
                           .select("carry", "found.n_words", "found.n_hit", "found.items").collect(), key=str)
                    for size in (50_000_000, 200))
    assert whole == parts and sum(row.n_hit > 0 for row in whole) == 13


def test_different_texts_with_one_id_both_stay(spark):
    chance = random.Random(4)
    one, other = prose(chance, 80), prose(chance, 80)
    rows = [(7, one), (7, other), (8, one), (9, other), (None, one)]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), "").collect()
    assert sorted(map(tuple, kept)) == sorted([(7, one), (7, other)])


def test_pipeline_on_odd_rows(spark, tmp_path):
    chance = random.Random(12)
    clean = [prose(chance, 80) for _ in range(80)]
    leak = " ".join(clean[0].split()[10:30])
    rows = [(i, text) for i, text in enumerate(clean)]
    rows += [(100, clean[5]), (101, clean[5].upper()), (102, "too short"), (103, None), (104, ""), (None, prose(chance, 80))]
    rows += [(200 + i, prose(chance, 60) + " rotter rotter" * 3) for i in range(80)] + [(7, clean[7])]
    docs = spark.createDataFrame([(i, t, None, "s", None, "extra", "clash") for i, t in rows],
                                 DOCS + ", found STRING, counts STRING")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i, _ in rows if i is not None and i != 102]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").distinct().write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sorted(ids, key=lambda i: (i is None, i)) == [*range(1, 80), None]
    out = corpus_pipeline.encode(spark, kept, str(tmp_path)).agg(F.min(F.size("ids") - F.col("n_tokens"))).first()
    assert out[0] == 0
