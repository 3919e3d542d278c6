"""Bins, embeddings and attention on hand-written rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from devicelens.operators import binning, embeddings, neighbors

INF = float("inf")


@pytest.mark.parametrize(
    ("edges", "x", "expected"),
    [
        ([0.0, 10.0, 20.0], 5.0, [0.5, 0.0, 0.0]),
        ([0.0, 10.0, 20.0], 15.0, [1.0, 0.5, 0.0]),
        ([12.0, 10.0, 20.0], 9.0, [0.0, 0.0, 0.0]),
        ([12.0, 10.0, 20.0], 10.0, [1.0, 0.0, 0.0]),
        ([10.0, 10.0, 20.0], 10.0, [1.0, 0.0, 0.0]),
        ([0.0, 10.0, 8.0], 10.0, [1.0, 0.0, 0.0]),
        ([0.0, 10.0, 8.0], 10.5, [1.0, 1.0, 0.0]),
        ([None, 10.0, None], 10.0, [1.0, 0.0, 0.0]),
        ([None, 10.0, None], 11.0, [1.0, 1.0, 0.0]),
        ([0.0, 1.0], 7.0, [0.5, 0.5, 0.5]),
        ([0.0, 10.0, 20.0], None, None),
    ],
)
def test_piecewise_linear_steps(spark, edges, x, expected):
    rows = spark.createDataFrame([(edges, x)], "edges array<double>, x double")
    assert rows.select(binning.piecewise_linear(F.col("x"), F.col("edges"), 3)).first()[0] == expected


def test_piecewise_linear_never_falls(spark):
    rng = random.Random(2)
    edges = [[rng.choice([None, rng.uniform(-2, 12)]), *sorted(rng.sample(range(10), 3)), rng.choice([None, rng.uniform(-2, 12)])] for _ in range(60)]
    rows = spark.createDataFrame([(i, [None if e is None else float(e) for e in own]) for i, own in enumerate(edges)], "i int, edges array<double>")
    x = F.explode(F.transform(F.sequence(F.lit(-8), F.lit(32)), lambda n: n / 2.0))
    found = rows.select("i", "edges", x.alias("x")).select("i", "x", binning.piecewise_linear(F.col("x"), F.col("edges"), 4).alias("slots"))
    last: dict = {}
    for r in found.orderBy("i", "x").collect():
        before = last.get(r["i"], [0.0] * 4)
        assert all(0 <= a <= b <= 1 for a, b in zip(before, r["slots"], strict=True))
        last[r["i"]] = r["slots"]


def made_up_rows(n: int = 12) -> list[tuple]:
    rng = random.Random(7)
    rows = [(i, f"c{i % 3}", [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(2)], [rng.uniform(-1, 1) for _ in range(3)]) for i in range(n)]
    return [*rows[:-1], (*rows[-1][:3], None)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), "packet_id long, device_class string, tokens array<array<double>>, embedding array<double>")


EDGES = [(0, 0), (0, 3), (0, 5), (1, 1), (1, 0), (2, 7)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame([(a, i, b, 0.5) for i, (a, b) in enumerate(EDGES)], "packet_id long, rank int, neighbor_id long, score double")


def dot(a, b):
    return sum(x * y for x, y in zip(a, b, strict=True))


def blend(query, keys, values):
    scores = [math.exp(dot(query, k) / math.sqrt(len(query))) for k in keys]
    return [sum(s * v[i] for s, v in zip(scores, values, strict=True)) / sum(scores) for i in range(len(values[0]))]


def test_labeled_edges_compare_both_ends(edges, rows):
    found = {(r["packet_id"], r["neighbor_id"]): (r["device_class"], r["neighbor_class"], r["same"]) for r in neighbors.labeled_edges(edges, rows).collect()}
    assert found == {(a, b): (f"c{a % 3}", f"c{b % 3}", a % 3 == b % 3) for a, b in EDGES}


def test_neighbor_aggregate_matches_plain_softmax(edges, rows):
    vectors = {r[0]: r[3] for r in made_up_rows()}
    for r in neighbors.neighbor_aggregate(edges, rows).collect():
        near = [vectors[b] for a, b in EDGES if a == r["packet_id"]]
        assert r["aggregate"] == pytest.approx(blend(vectors[r["packet_id"]], near, near))


@pytest.mark.parametrize("with_output", [False, True])
def test_heads_match_plain_attention(edges, rows, with_output):
    rng = random.Random(9)

    def matrix(n: int, width: int) -> list[list[float]]:
        return [[rng.uniform(-1, 1) for _ in range(width)] for _ in range(n)]

    heads = [neighbors.AttentionHead(matrix(3, 4), matrix(3, 4), matrix(2, 4)) for _ in range(2)]
    output = matrix(5, 4) if with_output else None
    tokens = {r[0]: r[2] for r in made_up_rows()}
    found = neighbors.multi_head_attention(edges, rows, heads, output).collect()
    assert len(found) == 2 * len({a for a, _ in EDGES})
    for r in found:
        near = [tokens[b][r["position"]] for a, b in EDGES if a == r["packet_id"]]
        own, expected = tokens[r["packet_id"]][r["position"]], []
        for h in heads:
            expected += blend([dot(w, own) for w in h.query], [[dot(w, t) for w in h.key] for t in near], [[dot(w, t) for w in h.value] for t in near])
        assert r["attended"] == pytest.approx([dot(w, expected) for w in output] if output else expected)


def test_sequence_embeddings_add_column_and_position(spark):
    df = spark.createDataFrame([(1, "x", "y"), (2, None, "z")], "packet_id long, a string, b string")
    vectors = spark.createDataFrame([("a", "x", [1.0, 0.0]), ("b", "y", [2.0, 0.0]), ("a", None, [5.0, 5.0]), ("b", None, [6.0, 6.0])], "column_name string, value string, vector array<double>")
    bias = spark.createDataFrame([("a", [0.5, 0.0]), ("b", [0.25, 0.0])], "column_name string, vector array<double>")
    places = spark.createDataFrame([(1, [0.0, 10.0]), (2, [0.0, 20.0])], "position int, vector array<double>")
    cells = embeddings.cell_vectors(df, vectors, ["a", "b"])

    def found(*tables):
        return {r["packet_id"]: r["vectors"] for r in embeddings.sequence_embeddings(cells, ["a", "b"], *tables).collect()}

    assert found() == {1: [[1.0, 0.0], [2.0, 0.0]], 2: [[5.0, 5.0], [6.0, 6.0]]}
    assert found(bias, places) == {1: [[1.5, 10.0], [2.25, 20.0]], 2: [[5.0, 15.0], [6.0, 26.0]]}


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "dot"])
@pytest.mark.parametrize(("spread", "centre"), [(1.0, 0.0), (1e-3, 1e4), (0.0, 1.0)])
def test_nearest_of_a_tile_match_all_scores(metric, spread, centre, monkeypatch):
    """Also where rows are copies, or so far from zero that a product of vectors can't tell their distances."""
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 5)) * spread, 4) + centre
    vectors[::9] = vectors[4]
    ids = rng.permutation(300)
    scores = neighbors._scores(vectors, vectors, metric, 1.0)
    want = {(ids[i], ids[j]) for i in range(300) for j in np.lexsort((ids, -np.round(scores[i], 6)))[:6]}
    if metric == "euclidean" and spread == 1.0:
        monkeypatch.setattr(neighbors, "_scores", None)  # needs no distance of every pair
    rows = pd.DataFrame({"id": ids, "vec": list(vectors)})
    found = neighbors._top_candidates(6, metric, 1.0, 6)(rows, rows)
    assert len(found) == 1800
    assert set(zip(found["packet_id"], found["neighbor_id"])) == want


@pytest.mark.parametrize("metric", ["euclidean", "cosine", "dot"])
def test_search_scores_few_pairs_and_misses_none(metric, monkeypatch):
    """With copies, zero vectors and clusters among 5,000 candidates, whose order is that of their ids."""
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(5000, 6)) + 3 * rng.normal(size=(20, 6))[rng.integers(0, 20, 5000)], 3)
    vectors[::50], vectors[1::90] = vectors[3], 0
    scores = neighbors._scores(vectors[:400], vectors, metric, 1.0)
    want = np.argsort(-np.round(scores, 6), axis=1, kind="stable")[:, :6]
    scored, plain = [], neighbors._scores
    monkeypatch.setattr(neighbors, "_scores", lambda q, c, *rest: scored.append(len(q) * len(c)) or plain(q, c, *rest))
    rows = pd.DataFrame({"id": range(5000), "vec": list(vectors)})
    found = neighbors._top_candidates(6, metric, 1.0, 6)(rows[:400], rows)
    found = found.sort_values(["packet_id", "rscore", "neighbor_id"], ascending=[True, False, True])
    assert (found["neighbor_id"].to_numpy().reshape(400, 6) == want).all()
    assert sum(scored) < 400 * 5000 / 4
