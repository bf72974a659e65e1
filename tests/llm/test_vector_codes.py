"""Vector codes against a plain comparison of every vector with every codebook entry."""

import hashlib
import math

import numpy as np

from tarmac.llm.vector_codes import CoverTree, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, size, rounds=4, parts=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [own[:size] for own in cut]

    def nearest(part, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, entry)), k) for k, entry in enumerate(books[part]))

    for _ in range(rounds):
        for p in range(parts):
            chosen = [nearest(p, v)[1] for v in cut[p]]
            members = [[v for v, k in zip(cut[p], chosen) if k == entry] for entry in range(len(books[p]))]
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    found = [[nearest(p, own[i]) for p, own in enumerate(cut)] for i in range(len(kept))]
    errors = [sum(d for d, _ in x) for x in found]
    labels = {label: sum(e for e, (_, _, other) in zip(errors, kept) if other == label) for _, _, label in kept}
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in x), e, labels[label], digest) for (i, _, label), x, e in zip(kept, found, errors))


def test_codes_equal_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 8))
    rows = [(int(i), [float(np.float32(x)) for x in centres[r.integers(12)] + r.normal(size=8) * r.choice([0, 0.01, 0.3])], [None, 1, 2][r.integers(3)], "x") for i in r.permutation(700)]
    rows += [(900 + i, rows[0][1], 7, "x") for i in range(300)]
    rows += [(1, None, 1, "x"), (2000, [], 1, "x"), (2001, [None] * 8, 1, "x"), (2002, [float("nan")] * 8, 1, "x"), (2003, [0.0] * 7 + [float("inf")], None, "x")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), size=20)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(tuple(x) for x in got.collect()) == brute_force(rows, 20)


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, -0.25, 0.0, 1.0], None, "x"), (1, [0.5, -0.25, 0.0, 1.0], None, "x"), (2, [0.0] * 8, 3, "x")]
    got = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(x.vec_id, x.code, x.error, x.label_error) for x in got] == [(1, "00000000", 0, 0)] * 2
    assert compress_vectors(spark.createDataFrame([(1, None, 1, "x")], SCHEMA)).collect() == []


def test_most_of_a_clustered_tree_is_assigned_by_its_upper_nodes():
    r = np.random.default_rng(4)
    centres = r.integers(-900, 900, (30, 6)).astype(float)
    points = centres[r.integers(30, size=1500)] + r.integers(-4, 5, (1500, 6))
    tree = CoverTree.of(points)
    start, entry = tree.nearest(points[tree.order], centres)
    chosen = np.repeat(entry, np.diff(np.append(start, len(points))))
    apart = ((points[tree.order][:, None] - centres) ** 2).sum(2)
    assert (chosen == apart.argmin(1)).all()
    assert len(start) < 150
