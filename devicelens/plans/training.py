"""Preparation pipelines, training, selection and scoring jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens import presets
from devicelens.operators import embeddings, features, labels, metrics, models, network, preparation, sampling, schema
from devicelens.operators.joins import small_side
from devicelens.sources import csv as csv_io
from devicelens.sources.tables import PacketTables
from devicelens.sources.workspace import work_dir, work_table

PID = presets.PACKET_ID
ROLES = ("label_source", "excluded", "categorical", "numeric", "high_cardinality")
LABEL = "device_class"


def _prepared(t: PacketTables):
    return preparation.fit_preparation(t.packets, t.device_labels, t.role_lists)


def write_prepared(split: DataFrame, state, out_dir: str) -> DataFrame:
    """Write features and labels per split and the fitted state; return the written features."""
    from pyspark import StorageLevel

    encoded = preparation.transform_preparation(split, state).persist(StorageLevel.MEMORY_AND_DISK)
    cats = list(state.roles.categorical)
    nums = list(state.roles.numeric)
    feature_cols = [F.element_at("cat_codes", i + 1).alias(c) for i, c in enumerate(cats)] + [F.col(c) for c in nums]
    encoded.select(PID, "split", *feature_cols).write.partitionBy("split").parquet(f"{out_dir}/features")
    encoded.select(PID, "split", F.col(LABEL).alias("target_device_type")).write.partitionBy("split").parquet(
        f"{out_dir}/labels"
    )
    save_state(state, f"{out_dir}/state")
    encoded.unpersist()
    return spark_read_features(encoded.sparkSession, out_dir)


def spark_read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written feature rows of all splits (``split`` is the partition column)."""
    return spark.read.parquet(f"{out_dir}/features")


def save_state(state, path: str) -> None:
    """Fitted state as parquet tables plus one JSON document of per-column scalars."""
    spark = state.codes.sparkSession
    state.codes.write.parquet(f"{path}/codes")
    state.bins.write.parquet(f"{path}/bins")
    state.label_codes.write.parquet(f"{path}/label_codes")
    doc = {
        "roles": {c: list(getattr(state.roles, c)) for c in ROLES},
        "listed": {c: list(role) for c, role in state.roles.listed.items()},
        "capped": list(state.capped_columns),
        "caps": [[r["column_name"], r["value"], r["rank"], r["rows"]] for r in state.caps],
        "fill": state.fill,
        "scale": {k: list(v) for k, v in state.scale.items()},
        "missing_token": state.missing_token,
    }
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "state string").coalesce(1).write.text(f"{path}/scalars")


def load_state(spark: SparkSession, path: str) -> preparation.PreparationState:
    """The fitted state that ``save_state`` wrote, feature order included."""
    doc = json.loads(spark.read.text(f"{path}/scalars").first()[0])
    from pyspark.sql import Row

    parts = {c: tuple(names) for c, names in doc["roles"].items()}
    parts["high_cardinality"] = frozenset(parts["high_cardinality"])
    roles = schema.ColumnRoles(**parts, listed={c: tuple(role) for c, role in doc["listed"].items()})
    st = preparation.PreparationState(roles=roles, missing_token=doc["missing_token"])
    st.capped_columns = tuple(doc["capped"])
    st.caps = [Row(column_name=a, value=b, rank=c, rows=d) for a, b, c, d in doc["caps"]]
    st.fill = doc["fill"]
    st.scale = {k: tuple(v) for k, v in doc["scale"].items()}
    st.codes = spark.read.parquet(f"{path}/codes")
    st.bins = spark.read.parquet(f"{path}/bins")
    st.label_codes = spark.read.parquet(f"{path}/label_codes")
    return st


def prepare_training_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, filter, split 70/15/15 per class, fit and apply the encodings, write the splits.

    Writes ``features/`` and ``labels/`` partitioned by split and ``state/`` below a
    new work folder; returns rows per (split, class).
    """
    t = PacketTables(spark, base_dir)
    split, state = _prepared(t)
    out = work_dir(spark, "prepared")
    write_prepared(split, state, out)
    lab = spark.read.parquet(f"{out}/labels")
    return lab.groupBy("split", "target_device_type").agg(F.count(F.lit(1)).alias("rows"))


def split_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packets per class of every split, per split, per class and overall, with their share of all prepared packets."""
    t = PacketTables(spark, base_dir)
    fit = labels.fit_rows(t.packets, t.device_labels, require=True)
    return sampling.split_totals(sampling.stratified_split(fit.select(PID, LABEL), LABEL, PID), LABEL).withColumnRenamed(LABEL, "target_device_type")


def masked_prepare_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked-model preparation: random 65/15/20 split, masks, codes, means, scaler, bins."""
    t = PacketTables(spark, base_dir)
    split, state = preparation.fit_masked_preparation(t.packets, t.device_labels, t.role_lists)
    save_state(state, work_dir(spark, "masked-state"))
    return split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def select_split(spark: SparkSession, base_dir: str, name: str = "test") -> DataFrame:
    """Data mask and label rows of one split of the masked preparation."""
    t = PacketTables(spark, base_dir)
    split, _ = preparation.fit_masked_preparation(t.packets, t.device_labels, t.role_lists)
    return split.filter(F.col("split") == name).select(PID, "mask", F.col(LABEL).alias("label"))


def split_files_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each split's features and labels as header CSV files and reload them."""
    t = PacketTables(spark, base_dir)
    split, state = _prepared(t)
    out = work_dir(spark, "split-files")
    encoded = preparation.transform_preparation(split, state)
    cats, nums = list(state.roles.categorical), list(state.roles.numeric)
    feats = encoded.select(
        PID, "split", *[F.element_at("cat_codes", i + 1).alias(c) for i, c in enumerate(cats)], *nums
    )
    feats = preparation._materialise(feats, spark, "split-encoded")
    labs = encoded.select(PID, "split", F.col(LABEL).alias("target_device_type"))
    rows = []
    for s in ("train", "val", "test"):
        fx = feats.filter(F.col("split") == s).drop("split")
        ly = labs.filter(F.col("split") == s).drop("split")
        csv_io.write_csv(fx, f"{out}/X_{s}")
        csv_io.write_csv(ly, f"{out}/y_{s}")
        back = csv_io.read_csv_union(spark, [f"{out}/X_{s}"], fx.schema)
        back_y = csv_io.read_csv_union(spark, [f"{out}/y_{s}"], ly.schema)
        if not _equal(back, fx):
            raise AssertionError(f"reloaded {s} features differ from the written rows")
        rows.append((s, back.count(), back_y.count(), len(fx.columns) - 1))
    vocab_back = features.to_long(
        csv_io.read_csv_union(spark, [f"{out}/X_{s}" for s in ("train", "val", "test")], feats.drop("split").schema),
        cats,
    ).distinct()
    expected = state.codes.select("column_name", F.col("code").cast("string").alias("value"))
    if not _equal(vocab_back, expected):
        raise AssertionError("reloaded splits do not give back the category vocabularies")
    return spark.createDataFrame(rows, "split string, rows long, label_rows long, columns int")


def _train(t: PacketTables, rounds: int = 25):
    split, state = _prepared(t)
    encoded = preparation.label_frame(preparation.transform_preparation(split, state), state)
    encoded = preparation._materialise(encoded, t.spark, "encoded")
    cands = models.train_candidates(encoded.filter(F.col("split") == "train"), state, rounds)
    return encoded, state, cands


def _select(encoded, state, cands):
    return models.select_candidate(encoded.filter(F.col("split") == "val"), cands, state)


def train_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training loss per round of the multiclass device classifier; saves the model."""
    t = PacketTables(spark, base_dir)
    _, _, cands = _train(t)
    out = work_dir(spark, "classifier")
    for r, m in cands.models.items():
        models.save_classifier(spark, cands.encoder, m, f"{out}/candidate_{r:03d}")
    return spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(cands.losses)], "round int, loss double"
    )


def train_evaluate_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, pick the best validation candidate (earliest on ties), report accuracy per split."""
    t = PacketTables(spark, base_dir)
    encoded, state, cands = _train(t)
    best = _select(encoded, state, cands)
    out = work_dir(spark, "selected-classifier")
    models.save_classifier(spark, cands.encoder, cands.models[best], f"{out}/model")
    save_state(state, f"{out}/state")
    spark.createDataFrame(
        [(i + 1, float(v)) for i, v in enumerate(cands.losses)], "round int, loss double"
    ).write.parquet(f"{out}/losses")
    scored = models.score(encoded, cands.encoder, cands.models[best], state)
    return models.accuracy(scored)


def fitted_classifier(spark: SparkSession, base_dir: str):
    """Train and select a classifier; returns (state, encoder, model)."""
    t = PacketTables(spark, base_dir)
    encoded, state, cands = _train(t)
    best = _select(encoded, state, cands)
    return state, cands.encoder, cands.models[best]


def score_labelled(packets: DataFrame, device_labels: DataFrame, state, encoder, model) -> DataFrame:
    """Predicted class name and class probabilities for every labelled packet."""
    rows = labels.map_labels(packets, device_labels)
    cleaned = features.clean_frame(rows, state.roles, missing_token=state.missing_token)
    encoded = preparation.transform_preparation(cleaned, state)
    scored = models.score(encoded, encoder, model, state)
    codes = small_side(state.label_codes).select(
        F.col("code").alias("predicted"), F.col(LABEL).alias("predicted_class")
    )
    return scored.join(codes, "predicted", "left").select(PID, "predicted_class", "outputs")


def train_neural_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss per round of a multi-layer network, the accuracy of its candidates, and which one was selected.

    Writes the selected network with the fitted state and its accuracy per split below a new work folder.
    """
    t = PacketTables(spark, base_dir)
    split, state = _prepared(t)
    found, rows = fit_network(split, state)
    out = work_dir(spark, "network")
    save_state(state, f"{out}/state")
    weights = [(name, list(w.shape), w.ravel().astype(float).tolist()) for name, w in {**found.weights, "offsets": found.offsets}.items()]
    spark.createDataFrame(weights, "name string, shape array<int>, weights array<double>").write.parquet(f"{out}/network")
    slots = zip(*(getattr(found.slots, c).tolist() for c in ("column", "low", "high", "first", "single")), strict=True)
    spark.createDataFrame(list(slots), "column int, low double, high double, first boolean, single boolean").coalesce(1).write.parquet(f"{out}/bin_slots")
    models.accuracy(found.score(rows, state)).write.parquet(f"{out}/accuracy")
    course = [(i, float(loss), found.val_accuracy.get(i), i == found.selected) for i, loss in enumerate(found.losses, 1)]
    return spark.createDataFrame(course, "round int, loss double, val_accuracy double, selected boolean")


def fit_network(split: DataFrame, state, **training) -> tuple[network.Network, DataFrame]:
    """A network trained on the train rows of a prepared split, and the prepared rows of all splits with their label."""
    rows = work_table(preparation.label_frame(preparation.transform_preparation(split, state), state), "network-rows")
    train, val = (rows.filter(F.col("split") == s) for s in ("train", "val"))
    return network.train_network(train, val, state, state.label_codes.count(), **training), rows


def batch_score_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every labelled packet with the selected classifier and write the predictions."""
    t = PacketTables(spark, base_dir)
    state, encoder, model = fitted_classifier(spark, base_dir)
    out = work_dir(spark, "scored")
    score_labelled(t.packets, t.device_labels, state, encoder, model).write.parquet(out)
    return spark.read.parquet(out)


def train_binary_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Camera-versus-other classifier on the masked preparation; AUC on val and test."""
    t = PacketTables(spark, base_dir)
    split, state = preparation.fit_masked_preparation(t.packets, t.device_labels, t.role_lists)
    encoded = preparation.transform_preparation(split, state).withColumn(
        "label", F.col(LABEL).startswith("Camera").cast("int")
    )
    encoded = preparation._materialise(encoded, spark, "masked-encoded")
    pipeline = models.encoder_pipeline(state)
    coded = models.with_code_columns(encoded, state)
    enc = pipeline.fit(coded.filter(F.col("split") == "train"))
    from pyspark.ml.classification import LogisticRegression

    data = enc.transform(coded)
    lr = LogisticRegression(maxIter=50, regParam=1e-3, family="binomial")
    model = lr.fit(data.filter(F.col("split") == "train").withColumn("label", F.col("label").cast("double")))
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(data).withColumn("positive", F.element_at(vector_to_array("probability"), 2))
    held = scored.filter(F.col("split").isin("val", "test"))
    auc = metrics.roc_auc(held, ("split",), "positive", "label")
    counts = held.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(auc, "split")


def imputation_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the last categorical column is recovered from the other features.

    The masked preparation hides the last categorical (the hold-out mask); a
    classifier trained on the other features predicts its code. Reports accuracy
    on val and test, and AUC when the column is binary. All packets take part, labelled or not.
    """
    t = PacketTables(spark, base_dir)
    split, state = preparation.fit_masked_preparation(t.packets, None, t.role_lists)
    encoded = preparation.transform_preparation(split, state)
    n_cat = len(state.roles.categorical)
    encoded = encoded.withColumn("label", F.element_at("cat_codes", n_cat).cast("double")).withColumn(
        "cat_codes", F.slice("cat_codes", 1, n_cat - 1)
    )
    from dataclasses import replace

    from devicelens.operators.schema import ColumnRoles

    roles = state.roles
    hidden = ColumnRoles(
        label_source=roles.label_source,
        excluded=roles.excluded,
        categorical=roles.categorical[:-1],
        numeric=roles.numeric,
        high_cardinality=roles.high_cardinality,
        listed=roles.listed,
    )
    st = replace(state, roles=hidden)
    encoded = preparation._materialise(encoded, spark, "imputation-encoded")
    pipeline = models.encoder_pipeline(st)
    coded = models.with_code_columns(encoded, st)
    enc = pipeline.fit(coded.filter(F.col("split") == "train"))
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    data = enc.transform(coded)
    model = LogisticRegression(maxIter=30, regParam=1e-3).fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data).withColumn("predicted", F.col("prediction").cast("int")).withColumn(
        "positive", F.element_at(vector_to_array("probability"), -1)
    )
    held = scored.filter(F.col("split").isin("val", "test"))
    acc = held.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.lit(100.0) * F.avg((F.col("predicted") == F.col("label")).cast("double"))).alias("accuracy"),
    )
    card = state.cardinalities().get(state.roles.categorical[-1], 0)
    if card == 2:
        auc = metrics.roc_auc(held, ("split",), "positive", "label")
    else:
        auc = held.select("split").distinct().withColumn("auc", F.lit(None).cast("double"))
    return acc.join(auc, "split").select(
        F.lit(state.roles.categorical[-1]).alias("column_name"), "split", "rows", "accuracy", "auc"
    )


def embedding_lookup(packets: DataFrame, role_lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """The vector of every categorical cell of every packet, from a supplied table (see ``operators.embeddings``)."""
    return _cell_vectors(packets, role_lists, vectors).select(PID, "position", "value", "vector")


def embed_packets(packets: DataFrame, role_lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """One vector per packet, the mean of its cells' vectors, ready for the neighbour searches."""
    return embeddings.mean_embeddings(_cell_vectors(packets, role_lists, vectors))


def positioned_embeddings(
    packets: DataFrame, role_lists: DataFrame, vectors: DataFrame, column_bias: DataFrame | None = None, position_vectors: DataFrame | None = None
) -> DataFrame:
    """A vector per categorical field of every packet, in column order; column and position may be added to them."""
    columns = list(schema.roles_for(packets, role_lists).categorical)
    return embeddings.sequence_embeddings(_cell_vectors(packets, role_lists, vectors), columns, column_bias, position_vectors)


def _cell_vectors(packets: DataFrame, role_lists: DataFrame, vectors: DataFrame) -> DataFrame:
    roles = schema.roles_for(packets, role_lists)
    cells = features.clean_frame(labels.distinct_packets(packets), roles, keep=(PID,), missing_token=None)
    return embeddings.cell_vectors(cells, vectors, list(roles.categorical))


def identify_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of every device in the capture, listed or not: the one with the highest mean probability over its packets."""
    t = PacketTables(spark, base_dir)
    return score_devices(t.packets, t.device_labels, *fitted_classifier(spark, base_dir))


def score_devices(packets: DataFrame, device_labels: DataFrame, state, encoder, model) -> DataFrame:
    """``device``, ``packets``, ``identified_class``, its mean probability ``score``, and ``labelled_class`` if listed.

    Packets without a device are left out. The name itself is no input of the model. Ties go to the first class by name.
    """
    device = presets.DEVICE_COLUMN
    rows = labels.distinct_packets(packets.filter(F.col(device).isNotNull()))
    cleaned = features.clean_frame(rows, state.roles, keep=(PID, device), missing_token=state.missing_token)
    scored = models.score(preparation.transform_preparation(cleaned, state, keep=(PID, device)), encoder, model, state)
    sums = scored.select(F.col(device).alias("device"), "outputs").mapInArrow(models.summed_outputs, "device string, code int, n long, p double")
    means = sums.groupBy("device", "code").agg(F.sum("n").alias("packets"), (F.sum("p") / F.sum("n")).alias("score"))
    # Class codes follow the names' order, so the smaller code wins a tie.
    best = means.groupBy("device").agg(F.max("packets").alias("packets"), F.max(F.struct("score", -F.col("code"))).alias("best"))
    best = best.select("device", "packets", (-F.col("best.col2")).alias("code"), "best.score")
    listed = device_labels.select(F.col("device_name").alias("device"), F.col(LABEL).alias("labelled_class"))
    named = best.join(small_side(state.label_codes), "code").join(small_side(listed), "device", "left")
    return named.select("device", "packets", F.col(LABEL).alias("identified_class"), "score", "labelled_class")


RECORD_COLUMNS = (PID, "cat_codes", "label")


def fitted_state_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted state, packed records and selected model, reload them and check the reapplied output."""
    t = PacketTables(spark, base_dir)
    encoded, state, cands = _train(t)
    best = _select(encoded, state, cands)
    return save_and_reload(t, encoded, state, cands.encoder, cands.models[best])


def save_and_reload(t: PacketTables, encoded: DataFrame, state, encoder, model) -> DataFrame:
    """What was saved and reloaded, item by item, whether it is equal, and whether reapplying it gives the saved records."""
    spark = t.spark
    out = work_dir(spark, "fitted-state")
    save_state(state, f"{out}/state")
    models.save_classifier(spark, encoder, model, f"{out}/model")
    columns = [*RECORD_COLUMNS, *state.roles.numeric]
    encoded.select(columns).write.parquet(f"{out}/records")

    again = load_state(spark, f"{out}/state")
    encoder_again, model_again = models.load_classifier(spark, f"{out}/model")
    records = spark.read.parquet(f"{out}/records")
    kept = small_side(again.label_codes.select(LABEL))
    rows = features.clean_frame(labels.map_labels(t.packets, t.device_labels).join(kept, LABEL, "left_semi"), again.roles)
    reapplied = work_table(preparation.label_frame(preparation.transform_preparation(rows, again), again), "reapplied")
    first = models.score(encoded, encoder, model, state).select(PID, "predicted")
    second = models.score(reapplied, encoder_again, model_again, again).select(PID, "predicted")
    same = _equal(reapplied.select(columns), records) and _equal(first, second)

    positions = [{c: i for i, c in enumerate(s.roles.features)} for s in (state, again)]
    items = [
        ("caps", len(state.caps), len(again.caps), [tuple(r) for r in state.caps] == [tuple(r) for r in again.caps]),
        ("medians", len(state.fill), len(again.fill), state.fill == again.fill),
        ("scale", len(state.scale), len(again.scale), state.scale == again.scale),
        *[
            (name, getattr(state, name).count(), getattr(again, name).count(), _equal(getattr(state, name), getattr(again, name)))
            for name in ("codes", "bins", "label_codes")
        ],
        ("feature_positions", *map(len, positions), positions[0] == positions[1]),
        ("records", encoded.count(), records.count(), _equal(encoded.select(columns), records)),
        ("model", model.weights.shape[1], model_again.weights.shape[1], (model.weights == model_again.weights).all()),
    ]
    return spark.createDataFrame(
        [(name, int(a), int(b), bool(equal and same)) for name, a, b, equal in items],
        "item string, saved long, reloaded long, reapplied_equal boolean",
    )


def _equal(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows, each as often."""
    rows = a.withColumn("_more", F.lit(1)).unionAll(b.withColumn("_more", F.lit(-1)))
    return rows.groupBy(*a.columns).agg(F.sum("_more").alias("_more")).filter("_more != 0").isEmpty()
