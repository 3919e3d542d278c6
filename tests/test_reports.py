"""Class quality, name reconciliation and the partner table, against plain calculations."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from devicelens.operators import labels
from devicelens.plans import augmentation, evaluation
from devicelens.sources.tables import PacketTables


def test_class_quality_matches_plain_counts(spark, small_dir):
    rows = {r["pred_id"]: r for r in PacketTables(spark, small_dir).predictions.where("task = 'multiclass'").collect()}
    true, predicted, correct = Counter(), Counter(), Counter()
    for r in rows.values():
        if r["true_class"] is None or not r["outputs"]:
            continue
        nans = [i for i, x in enumerate(r["outputs"]) if x != x]
        best = nans[0] if nans else r["outputs"].index(max(r["outputs"]))
        group = (r["run"], r["epoch"], r["split"])
        true[*group, r["true_class"]] += 1
        predicted[*group, best] += 1
        correct[*group, best] += best == r["true_class"]
    found = evaluation.class_quality_report(spark, small_dir).collect()
    assert len(found) == len(true | predicted)
    for r in found:
        key = (r["run"], r["epoch"], r["split"], r["class_code"])
        assert (r["support"], r["predicted"], r["correct"]) == (true[key], predicted[key], correct[key])
        assert r["precision"] == (correct[key] / predicted[key] if predicted[key] else None)
        assert r["recall"] == (correct[key] / true[key] if true[key] else None)


def test_names_that_differ_in_form_only(spark):
    packets = spark.createDataFrame(
        [(1, " CAFÉ cam　"), (1, " CAFÉ cam　"), (2, "café CAM"), (3, "Café Cam"), (4, "plug"), (5, None), (6, "other  x")],
        "packet_id long, device_mac string",
    )
    names = spark.createDataFrame([("Café Cam", "Camera"), ("Plug", "Plug"), ("PLUG ", "Switch"), ("other x", "X")], "device_name string, device_class string")
    found = labels.reconcile_device_names(packets, names).collect()
    assert {tuple(r) for r in found} == {
        (" CAFÉ cam　", 1, 1, "Camera", "Café Cam"),
        ("café CAM", 1, 1, "Camera", "Café Cam"),
        ("plug", 1, 2, None, None),
        ("other  x", 1, 0, None, None),
    }


def test_partners_are_a_permutation_and_those_used(spark, small_dir):
    found = augmentation.partner_permutation(spark, small_dir).cache()
    for name, job in (("mixup", augmentation.mixup), ("cutmix", augmentation.cutmix)):
        own = found.where(F.col("augmentation") == name)
        pairs = {r["packet_id"]: r["partner_id"] for r in own.collect()}
        assert set(pairs) == set(pairs.values())
        assert pairs == {r["packet_id"]: r["partner_id"] for r in job(spark, small_dir).select("packet_id", "partner_id").collect()}
