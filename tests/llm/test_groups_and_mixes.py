"""Clusters, draws by likeness and mixes against direct versions, on small made-up tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import clustering, importance, mixing

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_k_means(rows, k, rounds, size, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    x = np.array([v for _, v in kept])
    places = x[:k].copy()
    for last in [False] * rounds + [True]:
        d = ((x[:, None] - places) ** 2).sum(2)
        near = d.argmin(1)
        for j in range(0 if last else len(places)):
            if (near == j).any():
                places[j] = x[near == j].sum(0) // (near == j).sum()
    return Counter((i, int(j), int(own[j])) for (i, _), j, own in zip(kept, near, d)), places


@pytest.mark.parametrize("k, scale", [(1, 64), (7, 64), (12, 2), (400, 64)])
def test_clusters_equal_the_plain_method(spark, k, scale):
    rng = random.Random(k)
    middles = [[rng.uniform(-3, 3) for _ in range(4)] for _ in range(9)]
    rows = [(i, [m + rng.gauss(0, 0.4) for m in middles[i % 9]]) for i in range(300)]
    # Equal vectors, a repeated row, and vectors that don't fit.
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [rows[5]]
    rows += [(400, None), (401, []), (402, [1.0] * 3), (403, [1.0, None, 0.0, 0.0]), (404, [math.nan] * 4), (405, [math.inf, 0.0, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, key string, cluster int")
    got, places = clustering.k_means(table, k, rounds=6, size=4, scale=scale, seed=5)
    expected, expected_places = plain_k_means(rows, k, 6, 4, scale, 5)
    assert Counter(map(tuple, got.collect())) == expected
    assert np.array_equal(places, expected_places)


def test_no_fit_vector_gives_no_cluster(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(0)):
        got, places = clustering.k_means(rows, 3, rounds=2, size=4, scale=8, seed=1)
        assert got.count() == 0 and len(places) == 0 and got.columns == ["vec_id", "cluster", "distance"]


def plain_draw(rows, target, percent, seed, longest, buckets, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for r in found for b in r[2]), Counter(b for text in target for b in features(text)[1])
    wide, narrow = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * wide / ((s[b] + 1) * narrow))) for b in s}
    out, fit = [], []
    for i, n, own in found:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([i, len(own), weight, score, None])
        if n >= least and i is not None:
            fit.append(out[-1])
    fit.sort(key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(fit[:percent * len(fit) // 100], 1):
        r[4] = rank
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest, frequent", [(1, 200_000), (2, 200_000), (3, 5)])
def test_draw_equals_the_direct_version(spark, monkeypatch, longest, frequent):
    monkeypatch.setattr(importance, "FREQUENT", frequent)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "Lo", "mi", "É", "7", "st"]) for _ in range(rng.randint(1, 3)))
    rows = [(i, " ".join(word() + rng.choice(["", ",", "\n", "'s"]) for _ in range(rng.randint(0, 90)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "..."), (203, "one"), (None, "a text without a key " * 9), (204, "word " * 40_000), rows[3], rows[3]]
    target = [rows[7][1], None, "Some other words", rows[8][1]]
    docs = spark.createDataFrame([(*r, 0, "clash") for r in rows], "doc_id long, text string, score int, key string")
    wanted = spark.createDataFrame([(t, "x") for t in target], "text string, key string")
    got = importance.draw_like(docs, wanted, percent=30, seed=9, longest=longest, buckets=97)
    assert Counter(map(tuple, got.collect())) == plain_draw(rows, target, 30, 9, longest, 97, 20)


def test_draw_from_nothing_and_towards_nothing(spark):
    docs = spark.createDataFrame([(1, "some words " * 20)], "doc_id long, text string")
    none = docs.limit(0)
    assert importance.draw_like(none, docs, percent=50, seed=1).count() == 0
    assert importance.draw_like(docs, none, percent=100, seed=1).first().rank == 1


def test_targets_stop_at_the_most_repeats():
    sizes = {"a": 10, "b": 1000, "c": 500, None: 0}
    got = mixing.shares(sizes, {"a": 5, "b": 1, "c": 4}, percent=100, repeats=3)
    # a gives 30 words at most; 1480 are left for b and c, one to four.
    assert got == {None: 0, "a": 30, "b": 296, "c": 1184}
    assert mixing.shares({"a": 4, "b": 4}, {}, 1000, 2) == {"a": 8, "b": 8}


def test_mix_meets_its_targets_and_schedules(spark):
    rng = random.Random(5)
    rows = [(i, " \x0b".join("w" * rng.randint(1, 5) for _ in range(rng.randint(0, 60))), "big" if i % 3 else f"s{i % 4}") for i in range(600)]
    rows += [(600, None, "big"), (601, "", None), (602, "some words here", None), (None, "no key", "s1"), rows[4], rows[4]]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, source string, copies string, size int")
    weights = {"big": 1, "s0": 6, "s1": 2}
    schedules = {"s0": ((0.0, 0.0), (0.5, 0.0), (1.0, 2.0)), "s1": ((0.0, 1.0), (1.0, 0.0))}
    mixed = mixing.mix(docs, weights, schedules)
    got = mixed.collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.source, r["size"]) for r in got) == Counter((i, s, size(t)) for i, t, s in rows)
    totals, taken, targets = Counter(), Counter(), {}
    for r in got:
        totals[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken <= 3 * r["size"] and r.taken == sum(c.n_words for c in r.copies)
    assert sum(targets.values()) == pytest.approx(sum(totals.values()))
    assert all(r.source_size == totals[r.source] for r in got)
    assert taken == {s: int(t) for s, t in targets.items()}
    assert targets["s0"] == 3 * totals["s0"] and targets[None] == 9
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(7), weights, schedules).collect()), key=str)

    order = mixing.training_order(mixed).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    by_time = defaultdict(Counter)
    for r in order:
        by_time[r.source][min(int(r.position * 4), 3)] += r.n_words / targets[r.source]
    # Integrals of the schedules over the quarters of training.
    for source, parts in {"big": [1 / 4] * 4, "s0": [0, 0, 1 / 4, 3 / 4], "s1": [7 / 16, 5 / 16, 3 / 16, 1 / 16]}.items():
        assert [by_time[source][q] for q in range(4)] == pytest.approx(parts, abs=0.03)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r.target, r.taken, r.copies) for r in mixing.mix(docs, {"a": 2}).collect()] == [(0.0, 0, [])] * 2
    assert mixing.mix(docs.limit(0), {}).count() == 0
