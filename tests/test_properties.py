"""Properties of the jobs whose exact output is open (seeded draws, trees, approximations)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from devicelens import presets
from devicelens.operators import augment, binning, curate, features, neighbors, sampling
from devicelens.plans import augmentation, curation, neighbors as neighbor_jobs, preparation
from devicelens.sources.tables import PacketTables


def test_rank_within_groups_matches_a_global_ranking_under_skew(spark):
    # One hot group holding most rows, plus many tiny groups.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}") for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, g string")
    ranked = sampling.rank_within_groups(df, ["g"], "id", 42, "t")
    from devicelens.functions.hashing import seeded_hash

    w = Window.partitionBy("g").orderBy(seeded_hash(42, "t", "id"), "id")
    expected = df.withColumn("_rank", F.row_number().over(w))
    assert ranked.select("id", "_rank").exceptAll(expected.select("id", "_rank")).count() == 0


def test_stratified_split_ranks_no_whole_rows(spark, monkeypatch):
    """Unless copies of an id lie on both sides of a split's end; then sizes are exact all the same."""
    ranked = []
    rank = sampling.rank_within_groups
    monkeypatch.setattr(sampling, "rank_within_groups", lambda df, *a: ranked.append(df.columns) or rank(df, *a))
    rows = [(i, "ab"[i % 3 == 0], "x") for i in range(200)] + [(None, "a", "x"), (1, None, "x")]
    schema = "id long, g string, other string"
    got = sampling.stratified_split(spark.createDataFrame(rows, schema), "g", "id").collect()
    assert ranked == [["g", "id"]]
    ranks = rank(spark.createDataFrame([r for r in rows if r[1]], schema), ["g"], "id", presets.SEED, "split").collect()
    ends = {"a": (94, 114), "b": (47, 57)}
    want = {r["id"]: ["train", "val", "test"][sum(r["_rank"] > end for end in ends[r["g"]])] for r in ranks}
    assert {r["id"]: r["split"] for r in got} == want and len(got) == len(ranks)

    copies = sampling.stratified_split(spark.createDataFrame([(7, "a", "x")] * 20, schema), "g", "id")
    assert {r["split"]: r["count"] for r in copies.groupBy("split").count().collect()} == {"train": 14, "val": 3, "test": 3}


def test_class_histogram_counts_each_batch_first(spark):
    rows = [(1.0, 0.0, "a"), (1.0, -0.0, "a"), (1.0, None, "b"), (None, float("nan"), "b"), (2.0, 5.0, None)]
    df = spark.createDataFrame(rows, "v double, w double, g string").coalesce(1)
    found = binning.class_histogram(df, ["v", "w"], "g")
    assert {(r["feature"], str(r["value"]), r["label"], r["n"]) for r in found.collect()} == {
        ("v", "1.0", "a", 2), ("v", "1.0", "b", 1), ("w", "0.0", "a", 2), ("w", "nan", "b", 1)
    }


def test_stratified_split_sizes_are_exact_and_independent_of_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    split = preparation.stratified_split(spark, base)
    sizes = split.groupBy("device_class", "split").count().collect()
    per_class: dict = {}
    for r in sizes:
        per_class.setdefault(r["device_class"], {})[r["split"]] = r["count"]
    for cls, s in per_class.items():
        n = sum(s.values())
        train = (70 * n + 50) // 100
        val = (n - train) // 2
        assert s.get("train", 0) == train and s.get("val", 0) == val and s.get("test", 0) == n - train - val
    t = PacketTables(spark, base)
    from devicelens.operators import labels

    fit = labels.fit_rows(t.packets.repartition(13), t.device_labels).select("packet_id", "device_class")
    again = sampling.stratified_split(fit, "device_class").select("packet_id", "split")
    assert split.select("packet_id", "split").exceptAll(again).count() == 0
    assert split.count() == split.select("packet_id").distinct().count()


def test_random_split_sizes_within_bounds(spark, data_root):
    df = preparation.random_split(spark, os.path.join(data_root, "sf0.1"))
    n = df.count()
    for name, p in (("train", 0.65), ("val", 0.15), ("test", 0.20)):
        k = df.filter(F.col("split") == name).count()
        assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_balancing_keeps_exact_counts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = PacketTables(spark, base)
    cur = curate.curated_devices(t.packets, t.category_keywords, t.category_overrides, min_records=20)
    rows = curate.balance_undersample(t.packets, cur, min_samples=40, max_samples=100)
    got = {r["device_mac"]: r["count"] for r in rows.groupBy("device_mac").count().collect()}
    audit = {r["device"]: r["final_count"] for r in curate.balance_audit(cur, 40, 100).collect()}
    assert {k: v for k, v in audit.items() if v > 0} == got
    assert rows.count() == rows.select("packet_id").distinct().count()
    again = curate.balance_undersample(t.packets.repartition(5), cur, min_samples=40, max_samples=100)
    assert rows.select("packet_id").exceptAll(again.select("packet_id")).count() == 0
    over = curate.balance_oversample(t.packets, cur, min_samples=40, max_samples=100)
    counts = {r["device_mac"]: r["count"] for r in over.groupBy("device_mac").count().collect()}
    for r in cur.filter("status = 'categorized'").collect():
        assert counts[r["device"]] == min(max(r["packets"], 40), 100)


def _brute_force_edges(values, labels_, n_bins):
    """Independent best-first Gini tree over raw rows (small inputs only)."""
    order = np.argsort(values, kind="stable")
    x, y = np.asarray(values)[order], np.asarray(labels_)[order]
    classes = sorted(set(y))

    def gini_n(idx):
        if len(idx) == 0:
            return 0.0
        c = np.array([np.sum(y[idx] == k) for k in classes], dtype=float)
        return len(idx) - (c**2).sum() / len(idx)

    def best(lo, hi):
        best_gain, best_t, best_s = 0.0, None, None
        idx = np.arange(lo, hi)
        parent = gini_n(idx)
        for s in range(lo + 1, hi):
            if x[s] == x[s - 1]:
                continue
            gain = parent - gini_n(np.arange(lo, s)) - gini_n(np.arange(s, hi))
            t = (x[s - 1] + x[s]) / 2
            if gain > best_gain + 1e-9:
                best_gain, best_t, best_s = gain, t, s
        return best_gain, best_t, best_s

    leaves = [(0, len(x)) + best(0, len(x))]
    cuts = []
    while len(leaves) < n_bins:
        cand = [lf for lf in leaves if lf[4] is not None]
        if not cand:
            break
        pick = max(cand, key=lambda lf: (lf[2], -lf[3]))
        leaves.remove(pick)
        lo, hi, _, t, s = pick
        cuts.append(t)
        leaves.append((lo, s) + best(lo, s))
        leaves.append((s, hi) + best(s, hi))
    return [-np.inf, *sorted(cuts), np.inf]


@pytest.mark.parametrize("n_bins", [2, 4, 64])
def test_class_bins_match_brute_force(spark, n_bins):
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=300), 2)
    y = np.where(x + rng.normal(scale=0.5, size=300) > 0, "a", "b")
    y[::17] = "c"
    pdf = pd.DataFrame({"v": x, "device_class": y})
    pdf.loc[::23, "v"] = np.nan  # missing values are ignored
    df = spark.createDataFrame(pdf)
    got = binning.fit_class_bins(df, ["v"], "device_class", n_bins).first()["edges"]
    keep = ~np.isnan(pdf["v"].to_numpy())
    want = _brute_force_edges(pdf["v"].to_numpy()[keep], y[keep], n_bins)
    assert np.allclose(got, want)


@pytest.mark.parametrize("n_bins", [2, 5, 9])
def test_distributed_class_bins_match_brute_force(spark, n_bins):
    """A tiny local limit forces the bucketed search; edges must not change."""
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=400), 2)
    y = np.where(x + rng.normal(scale=0.7, size=400) > 0.2, "a", "b")
    y[::13] = "c"
    pdf = pd.DataFrame({"v": x, "w": np.round(x * 3, 0), "device_class": y})
    pdf.loc[::19, "v"] = np.nan
    df = spark.createDataFrame(pdf)
    local = {r["feature"]: r["edges"] for r in binning.fit_class_bins(df, ["v", "w"], "device_class", n_bins).collect()}
    spread = {
        r["feature"]: r["edges"]
        for r in binning.fit_class_bins(df, ["v", "w"], "device_class", n_bins, local_rows=9).collect()
    }
    keep = ~np.isnan(pdf["v"].to_numpy())
    want = _brute_force_edges(pdf["v"].to_numpy()[keep], y[keep], n_bins)
    assert np.allclose(spread["v"], want)
    assert spread == local


def test_a_large_feature_takes_few_distributed_passes(spark, monkeypatch):
    """Only leaves too large for one task are split over many; 12 bins would take 11 passes one split at a time."""
    rows = [(float(i), "c" if i % 10 == 0 else "ab"[i // 50 % 2]) for i in range(300)]
    df = spark.createDataFrame(rows, "v double, device_class string")
    passes = []
    evaluate = binning._evaluate_leaves
    monkeypatch.setattr(binning, "_evaluate_leaves", lambda *a: passes.append(a) or evaluate(*a))
    spread = binning.fit_class_bins(df, ["v"], "device_class", 12, local_rows=200).first()["edges"]
    assert 1 <= len(passes) <= 3
    assert spread == binning.fit_class_bins(df, ["v"], "device_class", 12).first()["edges"]
    assert len(spread) == 13


def test_distributed_regression_bins_match_local(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(0, 10, size=300), 1)
    target = np.sin(x) * 4 + np.round(rng.normal(size=300), 1)
    df = spark.createDataFrame(pd.DataFrame({"v": x, "t": target}))
    local = binning.fit_regression_bins(df, ["v"], "t", 6).first()["edges"]
    spread = binning.fit_regression_bins(df, ["v"], "t", 6, local_rows=7).first()["edges"]
    assert np.allclose(local, spread)


@pytest.mark.parametrize("bucket_rows", [10**6, 40, 7])
def test_bucketed_medians_match_numpy(spark, bucket_rows):
    rng = np.random.default_rng(3)
    cols = {
        "many": np.round(rng.normal(size=501), 1),  # odd count, repeated values
        "even": rng.integers(0, 9, size=501).astype(float),
        "flat": np.full(501, 2.5),
        "pairs": np.round(rng.uniform(0, 50, size=501), 0),
    }
    pdf = pd.DataFrame(cols)
    pdf.loc[::4, "even"] = np.nan  # leaves 375 present values
    pdf.loc[7, "pairs"] = np.nan  # leaves 500: the middle pair is averaged
    rows = [tuple(None if np.isnan(v) else float(v) for v in r) for r in pdf.itertuples(index=False)]
    sdf = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    long = features.to_long_numeric(sdf, list(cols))
    got = {r["column_name"]: r["median"] for r in features.exact_medians(long, bucket_rows).collect()}
    for c in cols:
        assert got[c] == float(pdf[c].dropna().median())


def test_medians_match_pandas(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    med = {r["column_name"]: r for r in preparation.impute_median(spark, base).collect()}
    t = PacketTables(spark, base)
    from devicelens.operators import features, labels, schema

    roles = schema.roles_for(t.packets, t.role_lists)
    fit = features.clean_frame(labels.fit_rows(t.packets, t.device_labels), roles).toPandas()
    for c in list(roles.numeric)[:40]:
        s = fit[c].dropna()
        want = float(s.median()) if len(s) else 0.0
        assert med[c]["median"] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_tiled_knn_equals_single_tile(spark, data_root):
    rows = PacketTables(spark, os.path.join(data_root, "sf0.01")).encoded_rows
    one = neighbors.knn_edges(rows, tile_rows=100000)
    many = neighbors.knn_edges(rows, tile_rows=37)
    assert one.select("packet_id", "rank", "neighbor_id").exceptAll(
        many.select("packet_id", "rank", "neighbor_id")
    ).count() == 0


def test_approximate_knn_recall(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = neighbor_jobs.knn_cosine(spark, base)
    approx = neighbor_jobs.approx_knn_cosine(spark, base)
    per_row = approx.groupBy("packet_id").count().select(F.min("count"), F.max("count")).first()
    assert per_row[0] == per_row[1] == 6
    found = exact.join(approx.select("packet_id", "neighbor_id"), ["packet_id", "neighbor_id"]).count()
    assert found / exact.count() >= 0.9


def test_mixup_partners_form_a_permutation(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = augmentation.mixup(spark, base)
    ids = out.select("packet_id").distinct().count()
    assert out.select("partner_id").distinct().count() == ids == out.count()
    rows = PacketTables(spark, base).encoded_rows.filter("embedding is not null")
    same = out.join(rows.select("packet_id", F.col("embedding").cast("array<double>").alias("e")), "packet_id")
    assert same.filter(F.col("embedding") != F.col("e")).count() == 0  # lam = 1 is the identity


def test_cutmix_and_noise_rates(spark, data_root):
    rows = PacketTables(spark, os.path.join(data_root, "sf0.1")).encoded_rows
    n = 6 * rows.count()
    swapped = augment.cutmix(rows, 0.1).select(F.sum("swapped")).first()[0]
    assert abs(swapped - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    noise = augment.missing_noise(rows, 0.1)
    zeroed = noise.select(F.sum(F.aggregate("mask", F.lit(0), lambda a, m: a + (1 - m)))).first()[0]
    assert abs(zeroed - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_curation_entry_thresholds(spark, data_root):
    audit = curation.curate_device_dataset(
        spark, os.path.join(data_root, "sf0.001"), min_records=5, min_samples=40, max_samples=100
    )
    for r in audit.collect():
        assert r["final_count"] == (0 if r["original_count"] < 40 else min(r["original_count"], 100))


def test_filled_scale_equals_scaling_filled_rows(spark, data_root):
    from devicelens.operators import features, labels, schema

    t = PacketTables(spark, os.path.join(data_root, "sf0.1"))
    roles = schema.roles_for(t.packets, t.role_lists)
    nums = list(roles.numeric)[:30]
    fit = features.clean_frame(labels.fit_rows(t.packets, t.device_labels), roles).select(*nums)
    fill = {r["column_name"]: r["median"] for r in features.fit_medians(fit, nums).collect()}
    fast = {r["column_name"]: (r["mean"], r["std"]) for r in features.fit_filled_scale(fit, nums, fill).collect()}
    slow = {
        r["column_name"]: (r["mean"], r["std"])
        for r in features.fit_standard_scale(features.fill_values(fit, fill), nums).collect()
    }
    for c in nums:
        assert fast[c][0] == pytest.approx(slow[c][0], rel=1e-9, abs=1e-9)
        assert fast[c][1] == pytest.approx(slow[c][1], rel=1e-7, abs=1e-9)


def test_sketch_counts_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    approx = curation.approx_device_counts(spark, base)
    packets = PacketTables(spark, base).packets.filter("device_mac is not null")
    exact = packets.groupBy(F.col("device_mac").alias("device"), F.to_date("frame_time").alias("day")).agg(
        F.count_distinct("packet_id").alias("exact")
    )
    joined = exact.join(approx, ["device", "day"], "full")
    assert joined.filter(F.col("packets").isNull() | F.col("exact").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("packets") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_distribution_total_counts_null_device_and_copies_once(spark):
    rows = [
        ("cam", 1), ("cam", 1), ("cam", 2),  # packet 1 stored twice
        ("plug", 3),
        (None, 4), (None, 4), (None, 5),  # packets without a device name
        ("hub", 6), ("hub", 7), ("hub", 8), ("hub", 9),
    ]
    df = spark.createDataFrame(rows, "device_mac string, packet_id long")
    got = {r["device"]: (r["packets"], r["percentage"]) for r in curate.entity_distribution(df).collect()}
    # 9 distinct packets in all; the null device counts in the denominator only.
    assert got == {"cam": (2, 22.22), "plug": (1, 11.11), "hub": (4, 44.44)}
    top = {r["name"]: r["share"] for r in curate.top_entities(df, df.limit(0).withColumn("device_class", df["device_mac"])).collect()}
    assert top["hub"] == pytest.approx(400 / 9)


def test_keywords_of_any_length_match_anywhere_in_a_name(spark):
    devices = ["Hall Cam", "cam", "ca", "", "Office Printer 2", "hidden camera hub"]
    counts = spark.createDataFrame([(d, 5) for d in devices], "device string, packets long")
    rules = [("cam", 2, "camera"), ("printer", 1, "printer"), (" 2", 3, "second"), ("hub", 0, None), ("a much longer keyword than any name", 1, "none")]
    keywords = spark.createDataFrame(rules, "keyword string, priority int, category string")
    found = {r["device"]: (r["status"], r["category"]) for r in curate.keyword_categorize(counts, keywords, 1).collect()}
    camera, unsure = ("categorized", "camera"), ("uncertain", None)
    assert found == dict(zip(devices, [camera, camera, unsure, unsure, ("categorized", "printer"), ("denied", None)], strict=True))
    none = curate.keyword_categorize(counts, keywords.limit(0), 1).collect()
    assert {r["status"] for r in none} == {"uncertain"}
