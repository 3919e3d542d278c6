"""Preparation and training on small captures: scaling, codes, features and class outputs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from devicelens.operators import features, labels, preparation
from devicelens.plans.training import _equal, score_labelled
from devicelens.sources.tables import PacketTables


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    t = PacketTables(spark, small_dir)
    split, state = preparation.fit_preparation(t.packets, t.device_labels, t.role_lists, min_support=100)
    return t, split, state


def test_copies_of_packets_are_dropped_without_aggregating_each_column(spark):
    rows = [(i, f"device {i}", None if i == 3 else float(i)) for i in [*range(50), *range(0, 50, 7), *[3] * 200]] + [(None, "lost", 0.5)] * 2
    found = labels.distinct_packets(spark.createDataFrame(rows, "packet_id long, device string, size double").repartition(3))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert plan.count("WindowGroupLimit") == 2  # also before rows are shuffled, however often a packet came
    assert sorted(map(tuple, found.collect()), key=str) == sorted(set(rows), key=str)


def test_constant_columns_with_gaps_have_deviation_one(spark):
    rows = [(i, *((None if i % 5 == 0 else v) for v in (0.1, 0.7, 12.3)), float(i % 2)) for i in range(1000)]
    df = spark.createDataFrame(rows, "packet_id int, a double, b double, c double, d double")
    found = features.fit_filled_scale(df, ["a", "b", "c", "d"], {"a": 0.1, "b": 0.7, "c": 12.3, "d": 0.0}).collect()
    std = {r["column_name"]: r["std"] for r in found}
    assert [std[c] for c in "abc"] == [1.0, 1.0, 1.0]
    assert std["d"] == pytest.approx(0.5)


def test_codes_are_places_in_sorted_order_by_either_lookup(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["Missing"] * 9 + [f"v{rng.randint(0, 400)}"]), rng.choice("zyx")) for i in range(3000)]
    df = spark.createDataFrame(rows, "packet_id int, a string, b string")
    codes = features.fit_ordinal_codes(df, ["a", "b"]).cache()
    values = [sorted({r[1] for r in rows}), sorted({r[2] for r in rows})]
    assert {(r["column_name"], r["value"], r["code"], r["cardinality"]) for r in codes.collect()} == {
        (c, v, i, len(own)) for c, own in zip("ab", values, strict=True) for i, v in enumerate(own)
    }
    expected = {i: [values[0].index(a), values[1].index(b)] for i, a, b in rows}
    for limit in (10, 100_000):
        found = features.encode_codes(df, codes, ["a", "b"], max_broadcast=limit).collect()
        assert {r["packet_id"]: r["codes"] for r in found} == expected


def test_splits_are_exact_per_kept_class(prepared):
    t, split, state = prepared
    counts = {r["device_class"]: r["count"] for r in labels.map_labels(t.packets, t.device_labels).groupBy("device_class").count().collect()}
    kept = {c: n for c, n in counts.items() if n >= 100}
    sizes = {(r["device_class"], r["split"]): r["count"] for r in split.groupBy("device_class", "split").count().collect()}
    assert {c for c, _ in sizes} == set(kept)
    assert all(sizes[c, "train"] == (70 * n + 50) // 100 for c, n in kept.items())
    assert [r["device_class"] for r in state.label_codes.orderBy("code").collect()] == sorted(kept)


def test_tables_are_equal_only_if_every_row_stands_as_often(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "id long, codes array<long>, size double")

    a, b = (1, [1, 2], None), (None, [3], 0.5)
    assert _equal(table(a, a, b), table(b, a, a))
    assert not _equal(table(a, a, b), table(a, b, b))
    assert not _equal(table(a, b), table(a, b, b))

    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def seen(x):
        read.add(1)
        return x

    assert _equal(table(a, a, b).withColumn("id", seen("id")), table(a, b, a))
    assert read.value == 3  # comparing takes one pass over each table
