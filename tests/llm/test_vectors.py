"""Operators on vectors against brute-force versions."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, slot int, score double, ids int"


def table(spark, vectors, labels):
    rows = [(i, v and [x if x is None else float(x) for x in v], label, "x", 1, 0.5, 7) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def clustered(rows, dimensions, seed=0):
    """Vectors around a few sparse centres, of very different lengths, with copies and zeros."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, dimensions)) * (random.random((12, dimensions)) < 0.2)
    found = (centres[random.integers(0, 12, rows)] + random.normal(size=(rows, dimensions)) * 0.02) * random.lognormal(0, 1, (rows, 1))
    found[rows // 2 : rows // 2 + rows // 10] = found[0]
    found[-3:] = 0
    return found.astype(np.float32)


ODD = [None, [], [1.0, None, 0.0, 0.0], [math.nan, 0.0, 0.0, 0.0], [math.inf, 0.0, 0.0, 0.0], [1.0, 2.0]]


def brute_negatives(vectors, labels, anchors, scale=256):
    whole, found = np.floor(np.asarray(vectors, float) * scale).astype(np.int64), set()
    ids = np.arange(len(whole))
    for a in anchors:
        score = whole @ whole[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            hard = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            found |= {(a, int(p), r, int(j), int(score[p]), int(score[j])) for r, j in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("kind", ["clustered", "random"])
def test_hard_negatives_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 40)
    vectors = clustered(900, 16) if kind == "clustered" else np.random.default_rng(1).normal(size=(900, 16)).astype(np.float32)
    labels = [i * i % 5 for i in range(900)]
    rows = negatives.hard_negatives(table(spark, vectors.tolist(), labels), F.col("vec_id") % 9 == 0).collect()
    assert rows and len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == brute_negatives(vectors, labels, range(0, 900, 9))


def test_ranges_of_coordinates_rule_out_most_rows():
    rows = clustered(900, 16).astype(float)
    lengths = np.linalg.norm(rows, axis=1)
    bucket = negatives.Bucket(rows, lengths)
    at = [10]
    best = rows @ rows[10]
    least = np.sort(best)[-5:-4]
    anchor, row, score = bucket.scores(rows[at], lengths[at], least)
    assert set(row) == set(np.flatnonzero(best >= least[0])) and np.allclose(score, best[row])
    assert not len(bucket.scores(rows[at], lengths[at], np.array([lengths[10] * lengths.max() * 1.01]))[0])


def test_hard_negatives_of_odd_rows(spark):
    good = [[4.0, 0, 0, 0], [4, 1, 0, 0], [3, 0, 0, 1], [3, 0, 1, 0], [0, 0, 0, 0], [-4, 0, 0, 0]]
    labels = [1, 1, 2, 2, 2, 1]
    vectors = table(spark, good + ODD + [[9.0, 9, 9, 9]], labels + [1] * len(ODD) + [None])
    rows = negatives.hard_negatives(vectors.union(vectors), F.when(F.col("vec_id") == 0, True), scale=1).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 2, 16, 12), (0, 1, 2, 3, 16, 12)]
    assert not negatives.hard_negatives(vectors.where("false"), F.lit(True)).collect()


def brute_codes(vectors, labels, parts=4, entries=256, rounds=4, scale=1024):
    whole = np.floor(np.asarray(vectors, float) * scale).astype(np.int64)
    codes, error, books = [], 0, []
    for points in np.split(whole, parts, axis=1):
        book = points[:entries].copy()

        def nearest(points=points, book=book):
            return ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)

        for _ in range(rounds):
            near = nearest()
            for entry in set(near):
                mine = points[near == entry]
                book[entry] = mine.sum(axis=0) // len(mine)
        codes.append(nearest())
        error = error + ((points - book[codes[-1]]) ** 2).sum(axis=1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    by_label = Counter()
    for label, e in zip(labels, error, strict=True):
        by_label[label] += int(e)
    return {(i, "".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[labels[i]], digest) for i in range(len(whole))}


@pytest.mark.parametrize("entries", [256, 9])
def test_vector_codes_match_brute_force(spark, monkeypatch, entries):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 150)
    vectors = clustered(700, 16)
    labels = [None if i % 11 == 0 else i % 3 for i in range(700)]
    rows = vector_codes.encode_vectors(table(spark, vectors.tolist(), labels), entries=entries).collect()
    assert len(rows) == 700 and {tuple(r) for r in rows} == brute_codes(vectors, labels, entries=entries)


def test_whole_subtrees_are_assigned_at_once():
    random = np.random.default_rng(3)
    centres = random.integers(-9000, 9000, (8, 4)).astype(float)
    points = centres[random.integers(0, 8, 1000)] + random.integers(-9, 9, (1000, 4))
    tree = vector_codes.build_tree(points)
    node, entry = vector_codes.assign(tree, centres)
    assert len(node) < 50 and (tree.end - tree.start)[node].sum() == 1000
    nearest = ((tree.points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert all((nearest[tree.start[n] : tree.end[n]] == e).all() for n, e in zip(node, entry, strict=True))


def test_vector_codes_of_odd_rows(spark):
    good = [[0.5, -0.5, 1.0, 0.0], [0.5, -0.5, 1.0, 0.0], [0.25, 0, 0, 0]]
    vectors = table(spark, good + ODD, [1, None, None] + [1] * len(ODD))
    rows = vector_codes.encode_vectors(vectors, rounds=0, scale=2).select("vec_id", "code", "error", "label_error").collect()
    assert {tuple(r) for r in rows} == {(0, "00000000", 0, 0), (1, "00000000", 0, 0), (2, "02020200", 0, 0)}
    assert len(vector_codes.encode_vectors(vectors.union(vectors)).collect()) == 6
    assert not vector_codes.encode_vectors(vectors.where("false")).collect()
