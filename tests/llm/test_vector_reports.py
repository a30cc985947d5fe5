"""Reports on embeddings against plain versions over the whole table."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from gavel.llm.clusters import cluster_vectors, reassign
from gavel.llm.codes import Codebook, encode_vectors
from gavel.llm.products import SortedLists, top_products
from gavel.llm.vectors import squared_distances

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, code string"


def made_up(width=64, rows=700, seed=1):
    """Made-up vectors around a few centres, with copies, ties, zeros, nulls and shared ids."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    vectors = (centres[draw.integers(0, 6, rows)] + draw.normal(size=(rows, width)) * 0.4) / 8
    held = [(i, v.tolist(), int(draw.integers(0, 3)) if i % 7 else None) for i, v in enumerate(vectors)]
    held += [(i + 1000, vectors[5].tolist(), 1) for i in range(30)] + [(1100, [0.0] * width, 2), (1100, [0.0] * width, 2), (None, vectors[9].tolist(), 2)]
    held += [(2000, None, 1), (2100, [float("nan")] * width, 1), (2200, [None] * width, 1), (2300, [float("inf")] * width, None), (100, vectors[50].tolist(), 1)]
    return [(*row, "clashing", "name") for row in held]


def kept(rows):
    return [(r[0], np.floor(np.array(r[1], np.float32).astype(float) * 1024).astype(int), r[2]) for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


def last(i):
    return 2**63 if i is None else i


def test_top_products_match_brute_force(spark):
    rows = made_up()
    held = kept(rows)
    expected = Counter()
    for at, (i, q, _) in enumerate(held):
        if i is not None and i % 100 == 0:
            scores = sorted((-int(q @ v), last(j)) for other, (j, v, _) in enumerate(held) if other != at)
            expected.update((i, place + 1, j, -s) for place, (s, j) in enumerate(scores[:10]))
    found = Counter((r.query_id, r.rank, last(r.vec_id), r.score) for r in top_products(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == expected


def test_top_products_of_few_and_uneven_vectors(spark):
    found = top_products(spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0]), (2, []), (3, [-1.0, 0.5, 9.0])], "vec_id bigint, embedding array<double>"))
    assert [tuple(r) for r in found.sort("rank").collect()] == [(0, 1, 1, 1024**2), (0, 2, 2, 0), (0, 3, 3, 0)]
    for none in ([], [(0, None)], [(0, [1.0])], [(7, [1.0])]):
        assert top_products(spark.createDataFrame(none, "vec_id bigint, embedding array<double>")).count() == 0


def test_lists_are_left_early():
    draw = np.random.default_rng(2)
    points = np.floor(draw.normal(size=(5000, 16)) * 1000)
    points[:40] *= 6
    lists, query = SortedLists(points), np.floor(draw.normal(size=16) * 1000)
    scores = points @ query
    least = np.sort(scores)[-10]
    for bound in (least, -np.inf):
        rows, found = lists.best(query, 10, bound)
        assert set(np.flatnonzero(scores >= least)) <= set(rows) and (scores[rows] == found).all() and len(rows) <= 100


def plain_clusters(rows, clusters=8, rounds=10):
    held = [r for r in kept(rows) if len(r[1]) == 64]
    points = np.array([v for _, v, _ in held])
    order = sorted(range(len(held)), key=lambda i: (held[i][0] is None, hashlib.sha256(f"3:{held[i][0]}".encode()).hexdigest()))
    centroids = points[order[:clusters]]
    for step in range(rounds + 1):
        squares = ((points[:, None] - centroids) ** 2).sum(axis=2)
        own = squares.argmin(axis=1)
        if step < rounds:
            centroids = np.array([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(len(centroids))])
    distance = squares.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, c, d, distance[own == c].sum(), distance.sum(), digest[c]) for (i, _, _), c, d in zip(held, own.tolist(), distance, strict=True))


def test_clusters_match_plain_rounds(spark, data_root):
    rows = [*made_up(), (5000, [0.5] * 63, 1, "", ""), (5001, [], 1, "", "")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, found.collect())) == plain_clusters(rows)
    few = rows[:5]
    assert Counter(map(tuple, cluster_vectors(spark.createDataFrame(few, SCHEMA)).collect())) == plain_clusters(few)
    assert cluster_vectors(spark.createDataFrame(rows[-2:], SCHEMA)).count() == 0
    table = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    assert Counter(map(tuple, cluster_vectors(table).collect())) == plain_clusters([tuple(r) for r in table.collect()])


def test_bounds_skip_most_comparisons():
    draw = np.random.default_rng(4)
    points = np.floor((draw.integers(0, 2, (8, 20))[draw.integers(0, 8, 3000)] + draw.normal(size=(3000, 20)) * 0.1) * 1000)
    history = points[None, :8]
    cluster, compared, distances = np.zeros(3000, np.int32), np.full(3000, -1, np.int32), np.zeros((3000, 8))
    again = []
    for _ in range(12):
        again.append(int(reassign(points, cluster, compared, distances, history).sum()))
        assert (cluster == squared_distances(points, history[-1]).argmin(axis=1)).all()
        moved = np.array([points[cluster == c].mean(axis=0) // 1 if (cluster == c).any() else history[-1][c] for c in range(8)])
        history = np.concatenate([history, moved[None]])
    assert again[0] == 3000 and max(again[4:]) < 600


def plain_codes(rows):
    held = sorted(kept(rows), key=lambda r: (last(r[0]), tuple(r[1])))
    points = np.array([v for _, v, _ in held]).reshape(len(held), 4, -1)
    books = points[:256].transpose(1, 0, 2).copy()
    for step in range(5):
        squares = ((points[:, :, None] - books) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if step < 4:
            for part in range(4):
                for entry in set(codes[:, part].tolist()):
                    own = points[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    errors = squares.min(axis=2).sum(axis=1)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(held, errors, strict=True):
        by_label[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return Counter((i, bytes(c.tolist()).hex(), e, by_label[label], digest) for (i, _, label), c, e in zip(held, codes, errors, strict=True))


@pytest.mark.parametrize(("width", "rows"), [(64, 700), (8, 700), (4, 60)])
def test_codes_match_plain_rounds(spark, width, rows):
    rows = made_up(width, rows)
    assert Counter(map(tuple, encode_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_codes(rows)


def test_codes_of_uneven_and_missing_vectors(spark):
    rows = [(1, [0.5] * 8, 1), (2, [0.25] * 4, 1), (3, [], None), (4, [0.5] * 8, 1), (5, None, 1)]
    found = {r.vec_id: (r.code, r.error, r.label_error) for r in encode_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    assert found == {1: ("00000000", 0, 0), 4: ("00000000", 0, 0), 2: (None, None, 0), 3: (None, None, None)}
    assert encode_vectors(spark.createDataFrame(rows[4:], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_masks_keep_all_entries_in_range():
    draw = np.random.default_rng(3)
    entries, points = draw.integers(-50, 50, (100, 3)).astype(float), draw.integers(-50, 50, (400, 3)).astype(float)
    radius = draw.integers(0, 40, 400).astype(float)
    within = (np.abs(points[:, None] - entries) <= radius[:, None, None]).all(axis=2)
    assert (Codebook(entries).candidates(points, radius) == within).all()


@pytest.mark.parametrize("size", [3000.0, 20_000.0])
def test_large_components_stay_exact(spark, size):
    draw = np.random.default_rng(8)
    rows = [(i, (draw.normal(size=64) * size / 4).tolist(), 1, "", "") for i in range(300)]
    assert Counter(map(tuple, encode_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_codes(rows)
    assert Counter(map(tuple, cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == plain_clusters(rows)
