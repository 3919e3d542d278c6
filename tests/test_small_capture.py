"""Jobs on a capture small enough to work out every result in plain Python."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from devicelens.plans import cleaning, preparation, profiling, training
from tests import small_capture

NUMBERS = {"64": 64.0, " 128 ": 128.0, "1e1": 10.0}
NUMERIC = ("ttl", "size")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    return small_capture.write(spark, tmp_path_factory.mktemp("capture"))


@pytest.fixture(scope="module")
def fit() -> list[dict]:
    """The 800 packets of supported classes, cleaned."""
    rows = []
    for r in small_capture.packets()[:800]:
        host = r["http_host"] if (r["http_host"] or "").strip() else None
        rows.append({"packet_id": r["packet_id"], "l4_tcp": {"1": "1", "1.0": "1"}.get(r["l4_tcp"], "0"), "http_host": host, "raw_tcp": r["l4_tcp"],
                     "ttl": NUMBERS.get(r["ttl"]), "size": r["size"], "device_class": small_capture.CLASSES[r["device_mac"]]})
    return rows


def by_name(df, *columns: str) -> dict:
    return {r[0]: tuple(r[c] for c in columns) for r in df.collect()}


def present(fit: list[dict], c: str) -> list[float]:
    return [r[c] for r in fit if r[c] is not None]


def test_imputers_and_scalers(spark, base, fit):
    means, medians = by_name(preparation.impute_mean(spark, base), "mean", "present"), by_name(preparation.impute_median(spark, base), "median")
    rough = by_name(preparation.approx_impute_median(spark, base), "median")
    standard, floored = by_name(preparation.standard_scale(spark, base), "mean", "std"), by_name(preparation.floored_scale(spark, base), "mean", "std")
    for c in NUMERIC:
        known = present(fit, c)
        assert means[c] == (pytest.approx(statistics.fmean(known)), len(known))
        assert medians[c] == (statistics.median(known),)
        assert rough[c][0] in (statistics.median_low(known), statistics.median_high(known))
        for found, fill in ((standard, medians[c][0]), (floored, means[c][0])):
            filled = known + [fill] * (len(fit) - len(known))
            assert found[c] == (pytest.approx(statistics.fmean(filled)), pytest.approx(statistics.pstdev(filled)))


def test_category_caps_and_cardinalities(spark, base, fit):
    hosts = Counter(r["http_host"] or "nan" for r in fit)
    expected = [(v, i + 1, n) for i, (v, n) in enumerate(sorted(hosts.items(), key=lambda x: (-x[1], x[0]))[:30])]
    rows = preparation.cap_categories(spark, base).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in rows] == expected
    assert by_name(preparation.category_cardinalities(spark, base), "with_missing", "without_missing") == {"l4_tcp": (2, 2), "http_host": (len(hosts), len(hosts) - 1)}


def test_token_ids_and_records(spark, base, fit):
    hosts = sorted({r["http_host"] or "nan" for r in fit})
    tokens = {r["packet_id"]: (r["token_ids"], r["mask_ids"]) for r in preparation.token_ids(spark, base).collect()}
    records = {r["packet_id"]: r for r in preparation.assemble_records(spark, base).collect()}
    scale = by_name(preparation.standard_scale(spark, base), "mean", "std")
    assert len(tokens) == len(records) == len(fit)
    for r in fit:
        codes = [int(r["l4_tcp"]), hosts.index(r["http_host"] or "nan")]
        assert tokens[r["packet_id"]] == ([0, 1 + codes[0], 3 + codes[1]], [1, 3, 5])
        record = records[r["packet_id"]]
        filled = [r[c] if r[c] is not None else statistics.median(present(fit, c)) for c in NUMERIC]
        assert record["num"] == pytest.approx([(x - scale[c][0]) / scale[c][1] for x, c in zip(filled, NUMERIC, strict=True)], abs=1e-5)
        assert (record["cat_ids"], record["cat_mask"], record["num_mask"]) == ([0, *codes], [1, 1, 1], [1, 1])
        assert record["label"] == ["Camera", "Hub", "Plug"].index(r["device_class"])


def test_masks(spark, base):
    observed = by_name(cleaning.observed_mask(spark, base), "mask")
    held_out = by_name(cleaning.holdout_mask(spark, base), "mask")
    rows = small_capture.packets()
    assert len(observed) == len(held_out) == len(rows)
    for r in rows:
        seen = [r["l4_tcp"] is not None, bool((r["http_host"] or "").strip()), r["ttl"] in NUMBERS, r["size"] is not None]
        assert observed[r["packet_id"]] == ([int(x) for x in seen],)
        assert held_out[r["packet_id"]] == ([1, 1, 1, 0],)


def test_schema_reports(spark, base):
    names = list(small_capture.packets()[0])
    assert [tuple(r) for r in cleaning.detect_entity_column(spark, base).collect()] == [("device_mac", "device_mac")]
    roles = {"device_mac": "label", "l4_tcp": "categorical", "http_host": "categorical", "ttl": "numeric", "size": "numeric"}
    assert by_name(cleaning.column_roles(spark, base), "role") == {c: (roles.get(c, "excluded"),) for c in names}
    order = ["l4_tcp", "http_host", "ttl", "size"]
    assert by_name(cleaning.select_features(spark, base), "position") == {c: (i,) for i, c in enumerate(order)}
    assert by_name(cleaning.feature_index(spark, base), "table_position", "packed_position") == {c: (names.index(c), i) for i, c in enumerate(order)}
    typed = by_name(cleaning.typed_table_ingest(spark, base), "is_categorical")
    assert "device_mac" not in typed
    assert [c for c, (categorical,) in typed.items() if categorical] == ["l4_tcp", "http_host"]


def test_profile_and_manifest(spark, base):
    rows = small_capture.packets()
    table = [*rows, *rows[:10]]
    found = by_name(profiling.table_profile(spark, base), "null_count", "distinct_count", "table_rows")
    report = by_name(profiling.build_feature_report(spark, base), "null_count", "distinct_count", "feature_index", "high_cardinality")
    features = ["l4_tcp", "http_host", "ttl", "size"]
    for c in rows[0]:
        counts = (sum(r[c] is None for r in table), len({r[c] for r in rows} - {None}))
        assert found[c] == (*counts, len(table))
        assert report[c] == (*counts, features.index(c) if c in features else None, c == "http_host")
    manifest = by_name(profiling.file_manifest(spark, base), "rows", "columns", "device_columns")
    assert manifest == {f: (sum(r["capture_file"] == f for r in table), len(rows[0]), ["device_mac"]) for f in ("part0", "part1")}


def test_fourier_features(spark, base):
    values = {(r["packet_id"], c): NUMBERS.get(r[c]) if c == "ttl" else r[c] for r in small_capture.packets() for c in NUMERIC}
    found = {(r["packet_id"], r["feature"]): r["features"] for r in preparation.fourier_features(spark, base).collect()}
    assert set(found) == {k for k, x in values.items() if x is not None}
    for k, encoded in found.items():
        assert encoded == pytest.approx([f(2 * math.pi * values[k] * b) for f in (math.sin, math.cos) for b in (0.5, 1.0, 2.0)], abs=1e-9)


def test_splits_keep_their_totals(spark, base, fit):
    totals = {(r["split"], r["target_device_type"]): (r["rows"], r["classes"], r["percentage"]) for r in training.split_totals(spark, base).collect()}
    sizes = {"train": 280, "val": 60, "test": 60}
    expected = {(s, c): (n, 1, n / 8) for s, n in sizes.items() for c in ("Camera", "Plug")} | {(s, None): (2 * n, 2, n / 4) for s, n in sizes.items()}
    assert totals == expected | {(None, c): (400, 1, 50.0) for c in ("Camera", "Plug")} | {(None, None): (800, 2, 100.0)}
    tags = defaultdict(set)
    for r in preparation.tag_rows(spark, base).collect():
        tags[r["tag"]].add(r["packet_id"])
    assert {t: len(ids) for t, ids in tags.items()} == {t: 2 * n for t, n in sizes.items()}
    assert set().union(*tags.values()) == {r["packet_id"] for r in fit}


def test_written_splits_reload(spark, base):
    found = by_name(training.split_files_roundtrip(spark, base), "rows", "label_rows", "columns")
    assert found == {"train": (560, 560, 4), "val": (120, 120, 4), "test": (120, 120, 4)}


def test_network_course_has_one_selected_round(spark, base):
    rows = training.train_neural_classifier(spark, base).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    assert all((r["val_accuracy"] is None) == (r["round"] % 5 > 0) for r in rows)
    candidates = {r["round"]: r["val_accuracy"] for r in rows if r["val_accuracy"] is not None}
    assert [r["round"] for r in rows if r["selected"]] == [min(candidates, key=lambda r: (-candidates[r], r))]
    # Only cameras send more than 1,000 bytes.
    assert max(candidates.values()) > 90


def test_masked_splits(spark, base):
    labelled = [r for r in small_capture.packets() if r["device_mac"] in small_capture.CLASSES]
    sizes = by_name(training.masked_prepare_splits(spark, base), "rows")
    assert sum(n for (n,) in sizes.values()) == len(labelled)
    for split, share in (("train", 0.65), ("val", 0.15), ("test", 0.2)):
        n = len(labelled)
        assert abs(sizes[split][0] - share * n) <= 4 * math.sqrt(n * share * (1 - share)) + 1
    masks, seen = by_name(cleaning.observed_mask(spark, base), "mask"), []
    for split in sizes:
        rows = by_name(training.select_split(spark, base, split), "mask", "label")
        seen += rows
        assert all(row == (*masks[i], small_capture.CLASSES[small_capture.packets()[i]["device_mac"]]) for i, row in rows.items())
    assert sorted(seen) == [r["packet_id"] for r in labelled]


def test_binary_and_hidden_column_models(spark, base):
    # Only cameras send more than 1,000 bytes, so a working classifier tells them apart.
    scores = by_name(training.train_binary_classifier(spark, base), "rows", "auc")
    assert set(scores) == {"val", "test"}
    assert all(auc > 0.8 for _, auc in scores.values())
    assert training.imputation_scores(spark, base).count() > 0
