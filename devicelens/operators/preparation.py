"""The two preparation flows as fitted state plus lazily applied transforms.

``fit_preparation`` runs the capture preparation: label, support filter, clean,
exact per-class 70/15/15 split, then train-fitted caps, medians, scaler and bins,
and category codes fitted on all splits. ``fit_masked_preparation`` runs the
masked-model variant: no support filter, independent 65/15/20 split, observed
masks taken before any fill, 'MissingValue' categories, train means and floored
standard deviations. The split frame is written once to the work folder so every
later fit reads it instead of recomputing (and so an executor loss only reruns
the stage that lost it).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.operators import binning, clean, features, labels, sampling, schema
from devicelens.operators.joins import small_side
from devicelens.sources.workspace import work_table

PID = presets.PACKET_ID
LABEL = "device_class"


@dataclass
class PreparationState:
    """Fitted state of one preparation run (small per-column tables and literals)."""

    roles: schema.ColumnRoles
    caps: list = field(default_factory=list)  # rows of (column_name, value, rank, rows)
    fill: dict = field(default_factory=dict)  # numeric -> fill value
    scale: dict = field(default_factory=dict)  # numeric -> (mean, std)
    codes: DataFrame | None = None  # (column_name, value, code, cardinality)
    bins: DataFrame | None = None  # (feature, edges, bins)
    label_codes: DataFrame | None = None  # (device_class, code)
    missing_token: str = presets.MISSING_TOKEN
    capped_columns: tuple = ()

    def cardinalities(self) -> dict:
        rows = self.codes.select("column_name", "cardinality").distinct().collect()
        return {r["column_name"]: int(r["cardinality"]) for r in rows}


def _materialise(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write to a new work folder and read back: a lineage cut that survives executor loss."""
    return work_table(df, name)


def fit_preparation(
    packets: DataFrame,
    device_labels: DataFrame,
    role_lists: DataFrame,
    min_support: int = presets.MIN_CLASS_SUPPORT,
    top_n: int = presets.TOP_CATEGORIES,
    n_bins: int = presets.N_BINS,
    seed: int = presets.SEED,
) -> tuple[DataFrame, PreparationState]:
    """Split frame (cleaned, with ``split``) and the fitted state of the capture preparation."""
    spark = packets.sparkSession
    roles = schema.roles_for(packets, role_lists).require_features()
    fit = labels.fit_rows(packets, device_labels, min_support, require=True)
    cleaned = features.clean_frame(fit, roles, missing_token=presets.MISSING_TOKEN)
    split = _materialise(sampling.stratified_split(cleaned, LABEL, PID, seed=seed), spark, "prepared-split")
    train = split.filter(F.col("split") == "train")
    cats, nums = list(roles.categorical), list(roles.numeric)
    capped = [c for c in cats if c in roles.high_cardinality]
    state = PreparationState(roles=roles, capped_columns=tuple(capped))
    state.caps = features.fit_category_caps(train, capped, top_n).collect() if capped else []
    state.fill = {
        r["column_name"]: r["median"] for r in features.fit_medians(train, nums).collect()
    }
    state.label_codes = _materialise(labels.encode_label(split), spark, "label-codes")
    after_caps = features.apply_category_caps(split, state.caps, capped)
    state.codes = _materialise(features.fit_ordinal_codes(after_caps, cats), spark, "prepared-codes")
    train_rows = after_caps.filter(F.col("split") == "train")
    filled_train = features.fill_values(train_rows, state.fill)
    state.scale = {
        r["column_name"]: (r["mean"], r["std"])
        for r in features.fit_filled_scale(train_rows, nums, state.fill).collect()
    }
    scaled_train = features.apply_scale(filled_train, state.scale)
    state.bins = _materialise(binning.fit_class_bins(scaled_train, nums, LABEL, n_bins), spark, "prepared-bins")
    return split, state


def transform_preparation(df: DataFrame, state: PreparationState, keep: tuple[str, ...] = (PID, LABEL, "split")) -> DataFrame:
    """Caps, fill and scale as one projection; categorical codes by a vocabulary join.

    Returns the columns of ``keep`` that are present, ``cat_codes``
    (array<long> in feature order; unseen values get the column's cardinality) and
    the scaled numerics.
    """
    cats, nums = list(state.roles.categorical), list(state.roles.numeric)
    capped = features.apply_category_caps(df, state.caps, list(state.capped_columns))
    scaled = features.apply_scale(features.fill_values(capped, state.fill), state.scale)
    coded = features.encode_codes(scaled, state.codes, cats)
    card = state.cardinalities()
    unseen = F.array(*[F.lit(card.get(c, 0)).cast("long") for c in cats])
    with_codes = coded.withColumn(
        "cat_codes", F.zip_with("codes", unseen, lambda c, k: F.coalesce(c, k))
    )
    return with_codes.select(*[c for c in keep if c in df.columns], "cat_codes", *nums)


def fit_masked_preparation(
    packets: DataFrame,
    device_labels: DataFrame | None,
    role_lists: DataFrame,
    n_bins: int = presets.N_BINS,
    seed: int = presets.SEED,
) -> tuple[DataFrame, PreparationState]:
    """Split frame with observed masks, and the masked-model fitted state.

    Without ``device_labels`` all distinct packets take part, and the state has no label codes and no bins.
    """
    spark = packets.sparkSession
    roles = schema.roles_for(packets, role_lists).require_features()
    labelled = labels.distinct_packets(packets) if device_labels is None else labels.map_labels(packets, device_labels)
    cats, nums = list(roles.categorical), list(roles.numeric)
    mask = clean.observed_mask_expr(labelled, cats, nums)
    cleaned = features.clean_frame(
        labelled.withColumn("mask", mask),
        roles,
        keep=(PID, LABEL, "mask"),
        missing_token=presets.MASKED_MISSING_TOKEN,
    )
    split = _materialise(sampling.random_split(cleaned, PID, seed=seed), spark, "masked-split")
    train = split.filter(F.col("split") == "train")
    state = PreparationState(roles=roles, missing_token=presets.MASKED_MISSING_TOKEN)
    state.codes = _materialise(features.fit_ordinal_codes(split, cats), spark, "masked-codes")
    state.fill = {r["column_name"]: r["mean"] for r in features.fit_means(train, nums).collect()}
    filled_train = features.fill_values(train, state.fill)
    state.scale = {
        r["column_name"]: (r["mean"], r["std"])
        for r in features.fit_filled_scale(train, nums, state.fill, floor=1e-6).collect()
    }
    if device_labels is not None:
        state.label_codes = labels.encode_label(device_labels)
        scaled_train = features.apply_scale(filled_train, state.scale)
        state.bins = _materialise(binning.fit_class_bins(scaled_train, nums, LABEL, n_bins), spark, "masked-bins")
    return split, state


def label_frame(df: DataFrame, state: PreparationState) -> DataFrame:
    """Attach the class code ``label`` from the (small) label-code table."""
    return df.join(small_side(state.label_codes).withColumnRenamed("code", "label"), LABEL, "left")
