"""Exact copies, clusters and hard negatives, against plain loops on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from flightlens.llm import centroid_clusters, digest_index, negative_search
from tests.llm.rows import ODD, documents

VECTORS = "vec_id long, embedding array<double>, label int, score string, cluster string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)


def odd_vectors(width):
    return [(9001, None, 1), (9002, [], 1), (9003, [1.0] * (width - 1), 1), (9004, [None] + [1.0] * (width - 1), 1),
            (9005, [float("nan")] * width, 1), (9006, [float("inf")] * width, 1), (9007, [1e300] * width, 1)]


def digest(text):
    return hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()


def test_copies_equal_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice(["Some text", "some TEXT", "some text ", "Ä", "ä", None, "", "same"])) for i in range(300)]
    rows += [(400 + i, f"text {i}") for i in range(50)] + [(500 + r[0], r[1]) for r in ODD]
    found = digest_index.mark_copies(documents(spark, rows), digest_index.DigestIndex.new(spark)).collect()
    groups = {}
    for key, text in rows:
        groups.setdefault(digest(text), []).append(key)
    expected = [(key, max(g := groups[digest(text)]), len(g), digest(text)) for key, text in rows]
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == sorted(expected)
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_copies_without_an_id_and_with_text_ids(spark):
    rows = [(None, "a"), (None, "a"), ("doc2", "a"), ("doc10", "a"), (None, "b"), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = digest_index.mark_copies(docs, digest_index.DigestIndex.new(spark)).collect()
    assert [(r["doc_id"], r["keep_id"]) for r in found if r["kept"] and r["text_sha256"] == digest("a")] == [("doc2", "doc2")]
    assert sum(r["kept"] for r in found) == 2
    assert digest_index.mark_copies(docs.limit(0), digest_index.DigestIndex.new(spark)).count() == 0


def test_later_rows_lose_against_the_index(spark):
    index = digest_index.DigestIndex.new(spark)
    first, later = documents(spark, [(1, "a"), (2, "b")]), documents(spark, [(5, "A"), (6, "c"), (7, "c")])
    for docs, kept in ((first, [1, 2]), (later, [7]), (later, [7])):  # the last delivery comes twice
        found = digest_index.mark_copies(docs, index)
        assert sorted(r["doc_id"] for r in found.where("kept").collect()) == kept
    assert index.owners().count() == 3


def test_new_rows_are_compared_without_moving_the_index(spark):
    index = digest_index.DigestIndex.new(spark)
    rows = documents(spark, [(1, "a")]).select(digest_index.text_digest("text").alias("digest"), "doc_id")
    index.add(rows.withColumnRenamed("doc_id", "owner"))
    plan = rows.repartition(8, "digest").join(index.owners().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def plain_clusters(rows, width, clusters, rounds, seed):
    points = {i: [int(np.floor(x * 256)) for x in v] for i, v, _ in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]
    for turn in range(rounds + 1):
        near = {i: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids)) for i, p in points.items()}
        if turn < rounds:
            own = [[points[i] for i in points if near[i][1] == n] for n in range(len(centroids))]
            centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    inertia = [sum(d for d, n in near.values() if n == i) for i in range(len(centroids))]
    name = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), name[n]) for i, (d, n) in near.items())


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_equal_a_plain_loop(spark, clusters):
    rng = np.random.default_rng(3)
    # Coarse values, so that vectors repeat and lie on planes between centroids.
    rows = [(i, (rng.integers(-3, 4, 5) / 128).tolist(), 1) for i in range(300)]
    found = centroid_clusters.cluster_vectors(vectors(spark, rows + odd_vectors(5)), width=5, clusters=clusters, rounds=3, seed=4)
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 5, clusters, 3, 4)


def test_clusters_of_nothing(spark):
    assert centroid_clusters.cluster_vectors(vectors(spark, odd_vectors(64))).count() == 0


def plain_negatives(rows, every):
    points = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows}
    found = []
    for anchor, (a, label) in points.items():
        if anchor % every == 0:
            scores = sorted((-int(a @ b), i, other) for i, (b, other) in points.items() if i != anchor)
            for s, positive, _ in [x for x in scores if x[2] == label][:5]:
                inside = [x for x in scores if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:5]
                found += [(anchor, positive, n, i, -s, -t) for n, (t, i, _) in enumerate(inside, 1)]
    return sorted(found)


def test_negatives_equal_a_plain_loop(spark, monkeypatch):
    for name, size in (("LEAF", 8), ("FANOUT", 2), ("SAMPLE", 300), ("LEAST", 4), ("ANCHORS", 20)):
        monkeypatch.setattr(negative_search, name, size)
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(6, 4))
    # Coarse values, so that scores tie; some vectors are repeated, and some scores are negative.
    rows = [(i, (np.round(middle[i % 6] * 8 + rng.normal(size=4) * 2) / 64).tolist(), int(rng.integers(3))) for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(40)]
    no_label = [(9100, [1.0] * 4, None), (None, [1.0] * 4, 1)]
    found = negative_search.hard_negatives(vectors(spark, rows + odd_vectors(4) + no_label), anchors_every=10).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, 10)


def test_boxes_pass_over_most_rows():
    rows = np.repeat(np.arange(64.0), negative_search.LEAF)[:, None] * [1.0, 2.0]
    search = negative_search.Search(-1, 0, True, [(100, 110)], 5)
    seen = []
    offer = search.offer
    search.offer = lambda scores, *rest: (seen.append(len(scores)), offer(scores, *rest))
    negative_search.Boxes(rows).search(np.array([1.0, 1.0]), search, np.arange(len(rows)), np.zeros(len(rows)))
    assert len(seen) == 1 and search.found[0][0].tolist() == [108.0] * 5 and search.found[0][1][0] == 36 * negative_search.LEAF


def test_negatives_of_nothing(spark):
    assert negative_search.hard_negatives(vectors(spark, odd_vectors(4)[:6])).count() == 0
