"""Every job that has reference SQL matches it on the small capture and the odd tables."""

from __future__ import annotations

import os

import pytest

from devicelens.plans import cleaning, curation, evaluation, neighbors, preparation, profiling
from tests.oracle import assert_same

CASES = {
    "entity_distribution": (curation.entity_distribution, curation.ENTITY_DISTRIBUTION_SQL),
    "entity_count_stats": (curation.entity_count_stats, curation.ENTITY_COUNT_STATS_SQL),
    "entity_count_histogram": (curation.entity_count_histogram, curation.ENTITY_COUNT_HISTOGRAM_SQL),
    "keyword_categorize": (curation.keyword_categorize, curation.KEYWORD_CATEGORIZE_SQL),
    "apply_category_overrides": (curation.apply_category_overrides, curation.APPLY_CATEGORY_OVERRIDES_SQL),
    "category_rollup": (curation.category_rollup, curation.CATEGORY_ROLLUP_SQL),
    "top_per_group": (curation.top_per_group, curation.TOP_PER_GROUP_SQL),
    "top_entities": (curation.top_entities, curation.TOP_ENTITIES_SQL),
    "balance_summary": (curation.balance_summary, curation.BALANCE_SUMMARY_SQL),
    "device_protocol_mix": (curation.device_protocol_mix, curation.DEVICE_PROTOCOL_MIX_SQL),
    "curate_device_dataset": (curation.curate_device_dataset, curation.CURATE_DEVICE_DATASET_SQL),
    "coerce_flags": (cleaning.coerce_flags, cleaning.COERCE_FLAGS_SQL),
    "sentinel_category": (cleaning.sentinel_category, cleaning.SENTINEL_CATEGORY_SQL),
    "derive_protocol": (cleaning.derive_protocol, cleaning.DERIVE_PROTOCOL_SQL),
    "drop_blank_or_zero": (cleaning.drop_blank_or_zero, cleaning.DROP_BLANK_OR_ZERO_SQL),
    "blank_to_null": (cleaning.blank_to_null, cleaning.BLANK_TO_NULL_SQL),
    "fill_missing_category": (cleaning.fill_missing_category, cleaning.FILL_MISSING_CATEGORY_SQL),
    "coerce_numeric": (cleaning.coerce_numeric, cleaning.COERCE_NUMERIC_SQL),
    "map_labels": (preparation.map_labels, preparation.MAP_LABELS_SQL),
    "attach_labels": (preparation.attach_labels, preparation.ATTACH_LABELS_SQL),
    "filter_attrition": (preparation.filter_attrition, preparation.FILTER_ATTRITION_SQL),
    "encode_label": (preparation.encode_label, preparation.ENCODE_LABEL_SQL),
    "bin_summary": (preparation.bin_summary, preparation.BIN_SUMMARY_SQL),
    "softmax_argmax": (evaluation.softmax_argmax, evaluation.SOFTMAX_ARGMAX_SQL),
    "accuracy_by_epoch": (evaluation.accuracy_by_epoch, evaluation.ACCURACY_BY_EPOCH_SQL),
    "select_best_epoch": (evaluation.select_best_epoch, evaluation.SELECT_BEST_EPOCH_SQL),
    "rmse": (evaluation.rmse, evaluation.RMSE_SQL),
    "cross_entropy": (evaluation.cross_entropy, evaluation.CROSS_ENTROPY_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "compare_predictions": (evaluation.compare_predictions, evaluation.COMPARE_PREDICTIONS_SQL),
    "knn_cosine": (neighbors.knn_cosine, neighbors.KNN_COSINE_SQL),
    "knn_dot": (neighbors.knn_dot, neighbors.KNN_DOT_SQL),
    "knn_euclidean": (neighbors.knn_euclidean, neighbors.KNN_EUCLIDEAN_SQL),
    "batch_local_knn": (neighbors.batch_local_knn, neighbors.BATCH_LOCAL_KNN_SQL),
    "knn_similarity_stats": (neighbors.knn_similarity_stats, neighbors.KNN_SIMILARITY_STATS_SQL),
    "mean_pool": (neighbors.mean_pool, neighbors.MEAN_POOL_SQL),
    "head_sample": (profiling.head_sample, profiling.HEAD_SAMPLE_SQL),
    "csv_head_per_file": (profiling.csv_head_per_file, profiling.CSV_HEAD_PER_FILE_SQL),
}

# Jobs whose contract fails when no class reaches the support threshold.
NEEDS_SUPPORT = {"min_class_support", "class_distribution"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("name", ["min_class_support", "class_distribution"])
def test_support_jobs_on_larger_capture(spark, data_root, name):
    job, sql = {
        "min_class_support": (preparation.min_class_support, preparation.MIN_CLASS_SUPPORT_SQL),
        "class_distribution": (preparation.class_distribution, preparation.CLASS_DISTRIBUTION_SQL),
    }[name]
    base = os.path.join(data_root, "sf0.1")
    assert_same(job(spark, base), sql, base)


# No device reaches the 1,000 packets that curation asks for in the smaller captures.
CURATED = ["apply_category_overrides", "balance_summary", "category_rollup", "curate_device_dataset", "keyword_categorize", "top_per_group"]


@pytest.mark.parametrize("name", CURATED)
def test_curation_on_larger_capture(spark, data_root, name):
    job, sql = CASES[name]
    base = os.path.join(data_root, "sf0.1")
    found = job(spark, base)
    assert found.count() > 0
    assert_same(found, sql, base)


def test_only_packets_of_curated_devices_are_kept(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    kept = curation.keep_entities(spark, base)
    devices = {r["device"] for r in curation.apply_category_overrides(spark, base).where("status = 'categorized'").collect()}
    packets = spark.read.parquet(f"{base}/packets.parquet").dropDuplicates(["packet_id"])
    assert devices
    assert kept.count() == packets.where(packets["device_mac"].isin(devices)).count()
