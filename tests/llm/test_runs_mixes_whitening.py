"""Periodic runs, source mixes and whitening against brute-force versions, on small made-up rows."""

from __future__ import annotations

import random
from fractions import Fraction
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelens.llm import jobs, mixing, periodic, whitening


def runs_by_scan(words: list, shortest: int = 24, periods: int = 3) -> list[tuple[int, int, int]]:
    found = set()
    for q in range(1, len(words)):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                length, own = end - start, words[start:end]
                smaller = any(own[:-r] == own[r:] for r in range(1, q))
                if length >= max(shortest, periods * q) and not smaller:
                    found.add((start, q, length))
                start = end - q + 1
    return [(start, length, q) for start, q, length in sorted(found)]


def looped_words(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice("abcdefgh"[:rng.choice([1, 3, 8])]) for _ in range(rng.randint(1, 40))]
        words += (part * rng.randint(1, 6))[:rng.randint(1, 120)]
    return words


def test_all_runs_of_short_sequences_are_found():
    rng = random.Random(1)
    for _ in range(600):
        part = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 30))]
        values = (part * 3)[:rng.randint(0, 40)]
        found = periodic.all_runs(np.array(values, np.int64))
        assert [tuple(run) for run in found.tolist()] == runs_by_scan(values, 0, 2)


def test_common_extensions_of_suffixes():
    rng = random.Random(2)
    values = [rng.randint(1, 2) for _ in range(60)]
    tree = periodic.SuffixTree(np.array(values))
    pairs = [(a, b) for a in range(60) for b in range(60) if a != b]
    expected = [next((k for k, (x, y) in enumerate(zip(values[a:], values[b:])) if x != y), 60 - max(a, b)) for a, b in pairs]
    assert tree.common(*np.array(pairs).T).tolist() == expected


def test_runs_of_documents_and_their_digests(spark):
    rng = random.Random(3)
    texts = [" ".join(looped_words(rng)) for _ in range(80)]
    texts += [None, "", " \t\n", "one", "a b " * 9, "ab " * 30_000, "x\x0by  " * 12, texts[0]]
    docs = [(i if i % 9 else None, t) for i, t in enumerate(texts)]
    got = jobs.looped_text(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = []
    for doc_id, text in docs:
        words = (text or "").encode().split()
        runs = runs_by_scan(words) if len(words) < 5000 else [(0, len(words), 1)]
        best = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                         sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
                         sha256(b" ".join(w for i, w in enumerate(words) if i not in dropped)).hexdigest()))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_runs_keep_other_columns_and_replace_clashing_ones(spark):
    docs = spark.createDataFrame([(1, "go " * 30, "mine", 5)], "doc_id long, text string, runs string, record int")
    found = periodic.find_runs(docs)
    assert found.columns == ["doc_id", "record", "runs", "collapsed"]
    assert found.first().collapsed == "go" and found.first().record == 5
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_subset_sums_are_the_nearest_possible():
    rng = random.Random(4)
    for _ in range(500):
        sizes = np.array(rng.sample(range(1, 15), rng.randint(0, 4)), np.int64)
        counts, budget = np.array([rng.randint(0, 4) for _ in sizes], np.int64), rng.randint(0, 60)
        chosen = mixing.subset_sum(sizes, counts, budget)
        sums = {int(np.dot(times, sizes)) for times in product(*[range(n + 1) for n in counts])}
        assert (chosen >= 0).all() and (chosen <= counts).all()
        assert abs(int(chosen @ sizes) - budget) == min(abs(s - budget) for s in sums)


def targets_by_hand(sizes: dict, weights: tuple, share: float) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        level = (budget - sum(2 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in order if s not in full))
        over = {s for s in order if s not in full and weight[s] * level >= 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_mixes_meet_their_targets_to_the_word(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "B", "é", "", None, "hot", "hot", "hot"]), rng.choice([None, 0, 7, 7, rng.randint(1, 400)]), "x") for i in range(3000)]
    rows += [(None, "twins", 10, "x")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    got = mixing.mix_sources(docs, (5, 2, 1), 1.5)
    assert got.columns == ["doc_id", "source", "size", "source_size", "target", "copies"]
    sizes: dict = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    expected = targets_by_hand(sizes, (5, 2, 1), 1.5)
    result = got.collect()
    assert len(result) == len(rows) and all(0 <= r.copies <= 2 and (r["size"] or not r.copies) for r in result)
    for source, target in expected.items():
        own = [r for r in result if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]} and own[0].target == pytest.approx(target)
        assert abs(sum((r["size"] or 0) * r.copies for r in own) - target) <= 5  # half of a common size
    again = mixing.mix_sources(docs.repartition(5), (5, 2, 1), 1.5).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, result), key=repr)
    assert mixing.mix_sources(docs.limit(0), (1,), 1.0).count() == 0
    assert {r.copies for r in mixing.mix_sources(docs.filter("size = 0"), (1,), 1.0).collect()} == {0}


def test_words_are_counted_between_ascii_spaces(spark):
    docs = spark.createDataFrame([(t,) for t in ("a\x0bb\x0cc", "  a b ", "", None)], "text string")
    assert [r[0] for r in docs.select(mixing.word_count()).collect()] == [3, 1, 0, 0]


def test_eigenvectors_of_given_matrices():
    rng = np.random.default_rng(6)
    for size, count, values in ((40, 8, rng.uniform(50, 60, 40)), (90, 5, 1 / np.arange(1, 91)), (6, 6, np.array([3, 3, 3, 1, 0, 0.0])), (1, 1, np.array([2.0]))):
        axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
        matrix = (axes * values) @ axes.T
        found, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, size, count)
        top = np.sort(values)[::-1]
        assert np.allclose(found, top[:count], atol=1e-12 * top[0])
        assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-11 * top[0]
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_whitened_vectors_equal_those_of_a_full_decomposition(spark):
    rng = np.random.default_rng(7)
    values = (rng.standard_normal((400, 12)) * np.linspace(1, 2, 12)).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)] + [(900, values[0].tolist(), 2)] * 3
    dropped = [(901, None, 0), (902, [None] * 12, 0), (903, [float("nan")] * 12, 0), (904, [1.0] * 11 + [float("-inf")], 0), (905, [1.0], 0), (906, [], 0)]
    table = spark.createDataFrame(rows + dropped, "vec_id long, embedding array<float>, n int")
    got = whitening.whiten(table, count=5).orderBy("vec_id").collect()
    x = np.floor(64 * np.array([v for _, v, _ in rows], float)).astype(np.int64) + 1_000_000
    exact = x * len(x) - x.sum(axis=0)
    centre = exact / len(x)
    covariance = centre.T @ centre / len(x)
    strength, axes = np.linalg.eigh(covariance)
    strength, axes = strength[::-1][:5], axes[:, ::-1][:, :5]
    expected = centre @ axes / np.sqrt(strength)
    found = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == [i for i, _, _ in rows]
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-10)
    assert [int(r.deviation) for r in got] == (exact.astype(object) ** 2).sum(axis=1).tolist()
    assert got[0].n == len(rows) and got[0].identity_error < 1e-10
    assert np.allclose(got[0].explained, strength / np.trace(covariance))


def test_tables_without_variance_or_vectors_have_no_components(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    assert [(r.whitened, r.explained, int(r.deviation)) for r in whitening.whiten(equal).collect()] == [([], [], 0)] * 3
    assert whitening.whiten(equal.limit(0)).count() == 0
    assert whitening.whiten(equal.select("vec_id", F.lit(None).cast("array<double>").alias("embedding"))).count() == 0
