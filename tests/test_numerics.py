"""Correlations, drift, cell vectors and AUC against plain calculations."""

from __future__ import annotations

import math
import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from devicelens.operators import embeddings, features, metrics, numerics


def test_correlations_use_the_rows_that_hold_both_values(spark):
    rng = random.Random(3)
    nan, inf = float("nan"), float("inf")
    rows = [(x := rng.gauss(1e6, 1), -2 * x + rng.gauss(0, 1), 5.0, None, rng.choice([x, None, nan, inf])) for _ in range(500)]
    rows.append((None, 7.0, 6.0, 1.0, None))
    found = numerics.pairwise_correlations(spark.createDataFrame(rows, "b double, a double, c double, d double, e double"), list("bacde"))
    found = {(r["feature_a"], r["feature_b"]): (r["packets"], r["correlation"]) for r in found.collect()}
    assert len(found) == 10
    for (one, other), (n, correlation) in found.items():
        pairs = [(r["bacde".index(one)], r["bacde".index(other)]) for r in rows]
        pairs = [p for p in pairs if all(v is not None and math.isfinite(v) for v in p)]
        assert n == len(pairs)
        if len(pairs) < 2 or any(len(set(v)) < 2 for v in zip(*pairs, strict=True)):
            assert correlation is None
            continue
        x, y = ([v - sum(side) / n for v in side] for side in zip(*pairs, strict=True))
        expected = sum(p * q for p, q in zip(x, y, strict=True)) / math.sqrt(sum(p * p for p in x) * sum(q * q for q in y))
        assert correlation == pytest.approx(expected, abs=1e-9)


def test_drift_compares_the_latest_week_with_earlier_packets(spark):
    last = datetime(2031, 3, 30)
    old, new = last - timedelta(days=7), last - timedelta(days=6)
    rows = [(i, old, v, 1.0) for i, v in enumerate([1.0, 2.0, 2.5, None])] + [(9, new, 5.0, 1.0), (9, new, 5.0, 1.0), (10, last, 2.0, 1.0)]
    packets = spark.createDataFrame(rows, "packet_id long, frame_time timestamp, x double, same double")
    bins = [("x", [0.0, 2.0, 3.0]), ("same", [0.0, 2.0]), ("absent", [0.0, 1.0]), ("x2", None)]
    bins = spark.createDataFrame(bins, "feature string, edges array<double>")
    found = {r["feature"]: tuple(r)[1:] for r in numerics.feature_drift(packets, bins).collect()}
    expected = (0.5 - 0.25) * math.log(0.5 / 0.25) + (0.0001 - 0.25) * math.log(0.0001 / 0.25)
    assert found == {"x": (pytest.approx(expected), 0.25, 0.0), "same": (0.0, 0.0, 0.0)}
    alone = numerics.feature_drift(packets.where("packet_id > 8"), bins).collect()
    assert {tuple(r) for r in alone} == {("x", None, None, 0.0), ("same", None, None, 0.0)}


def test_packets_take_the_mean_of_their_cells_vectors(spark):
    cells = spark.createDataFrame([(1, "a", "b"), (2, "A", None), (3, None, "rare")], "packet_id long, p string, q string")
    table = [("p", "a", [1.0, 3.0]), ("q", "b", [3.0, 5.0]), ("p", None, [0.0, 8.0]), ("q", None, [2.0, 0.0]), ("q", "a", [9.0, 9.0])]
    vectors = spark.createDataFrame(table, "column_name string, value string, vector array<double>")
    found = embeddings.mean_embeddings(embeddings.cell_vectors(cells, vectors, ["p", "q"])).collect()
    assert {(r["packet_id"], tuple(r["embedding"]), r["missing"]) for r in found} == {(1, (2.0, 4.0), 0), (2, (1.0, 4.0), 2), (3, (1.0, 4.0), 2)}


def test_auc_counts_pairs_and_halves_ties(spark):
    rng = random.Random(5)
    rows = [(g, rng.randint(0, 40) / 40, rng.randint(0, 1)) for g in "xy" for _ in range(300)] + [("z", 0.5, 1)]
    found = metrics.roc_auc(spark.createDataFrame(rows, "g string, score double, label int"), ("g",), "score", "label")
    for group, auc in found.collect():
        sides = [[s for g, s, label in rows if g == group and label == k] for k in (1, 0)]
        wins = sum((p > n) + (p == n) / 2 for p in sides[0] for n in sides[1])
        assert auc == (pytest.approx(wins / len(sides[0]) / len(sides[1])) if all(sides) else None)


@pytest.mark.parametrize("margin", [0.02, 0.0])
def test_bracketed_medians_match_plain_ones(spark, margin):
    rng = random.Random(6)
    inf = float("inf")
    draws = {
        "spread": lambda: rng.gauss(0, 1), "tied": lambda: rng.choice([0.0, 0.0, 0.0, 5.0]), "two": lambda: rng.choice([1.0, 2.0]), "sparse": lambda: rng.choice([None] * 50 + [rng.random()]),
        "endless": lambda: rng.choice([inf, inf, 1.0]), "odd": lambda: rng.choice([float("nan"), None, -inf, 3.0, 4.0]), "none": lambda: None,
    }
    rows = [tuple(f() for f in draws.values()) for _ in range(9001)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in draws)).repartition(7)
    table = table.select(*[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in draws])
    found = {r["column_name"]: r["median"] for r in features.bracketed_medians(table, list(draws), points=900, margin=margin).collect()}
    for i, c in enumerate(draws):
        known = [r[i] for r in rows if r[i] is not None and r[i] == r[i]]
        assert found.get(c) == (statistics.median(known) if known else None)
