"""Document quality: exact repetition counts, then a calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm.arrays import SPACE, mix, prefix_hash, span_hash, text_slices, words
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package

#: Buckets of word features and of character n-gram features.
BUCKETS = 1 << 12
#: Labelled documents that the classifier is fitted on at most.
FIT_ROWS = 3000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.5

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """Weights of word and n-gram frequencies, and the scaling that turns their sum into a probability."""

    weights: np.ndarray  # 2 x BUCKETS
    slope: float
    offset: float


def _features(data: np.ndarray, offsets: np.ndarray, spans, prefix: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets and each text's first one, for words and for character trigrams within a text."""
    starts, ends, texts = spans
    word = (span_hash(prefix, starts, ends) >> np.uint64(52)).astype(np.int64)
    wide = data.astype(np.uint32)
    gram = np.zeros(len(data), np.uint32)
    gram[:-2] = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) + wide[2:] * np.uint32(0xC2B2AE3D)
    gram = ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    inside = np.ones(len(data), bool)
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    return [(word, texts), (gram[inside].astype(np.int64), np.concatenate([[0], np.cumsum(inside)])[offsets])]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur twice or more."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def _counts(data: np.ndarray, offsets: np.ndarray, spans, prefix: np.ndarray) -> dict[str, np.ndarray]:
    starts, ends, texts = spans
    n = len(offsets) - 1
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    characters = ((data & 0xC0) != 0x80) & ~SPACE[data]

    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    begin, end = cuts[:-1], cuts[1:]
    end = end - (data[end - 1] == 10)
    with_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end = begin[with_word], end[with_word]
    owner = np.searchsorted(offsets, begin, side="right") - 1
    lines = span_hash(prefix, begin, end) ^ salt[owner]
    distinct = np.unique(lines, return_index=True)[1]

    word_prefix = prefix_hash(span_hash(prefix, starts, ends))
    owner_of_word = np.repeat(np.arange(n), np.diff(texts))
    at = np.arange(max(0, len(starts) - REPEAT_WINDOW + 1))
    at = at[owner_of_word[at] == owner_of_word[at + REPEAT_WINDOW - 1]] if len(at) else at
    at = at[_repeated(span_hash(word_prefix, at, at + REPEAT_WINDOW) ^ salt[owner_of_word[at]])] if len(at) else at
    open_windows = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + REPEAT_WINDOW, minlength=len(starts) + 1)
    covered = np.cumsum(open_windows)[: len(starts)] > 0
    return {
        "n_words": np.diff(texts),
        "word_chars": _sums(characters, offsets),
        "n_symbols": _sums(SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(owner, minlength=n) - np.bincount(owner[distinct], minlength=n),
        "n_repeat_words": _sums(covered, texts),
    }


def _judge(data: np.ndarray, offsets: np.ndarray, model: QualityModel) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    if len(data) == 0:
        out = dict.fromkeys(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), np.zeros(n, np.int64))
        logit = np.zeros(n)
    else:
        spans, prefix = words(data, offsets), prefix_hash(data)
        out = _counts(data, offsets, spans, prefix)
        logit = sum(
            _sums(weights[buckets].astype(np.float64), bounds) / np.maximum(np.diff(bounds), 1)
            for weights, (buckets, bounds) in zip(model.weights, _features(data, offsets, spans, prefix), strict=True)
        )
    probability = 1 / (1 + np.exp(-np.clip(model.slope * logit + model.offset, -500, 500)))
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    return out | {"base_failed": failed, "probability": probability, "kept": ~failed & (probability >= MIN_PROBABILITY)}


def _logistic(x: np.ndarray, y: np.ndarray, use: np.ndarray, decay: float, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights of a ridge logistic regression on the rows in ``use``, by gradient steps of adaptive size."""
    w, first, second = (np.zeros(x.shape[1], x.dtype) for _ in range(3))
    y, share = y.astype(x.dtype), (use / use.sum()).astype(x.dtype)
    for t in range(1, steps + 1):
        slope = ((1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - y) * share) @ x + decay * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w = w - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on up to ``fit_rows`` labelled documents, chosen by a hash of their key; a fifth of them calibrates.

    Labels that are null or without a document are left out. With fewer than two classes everything that passes the
    repetition rules is kept.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("double").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "y").limit(fit_rows)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")

    def frequencies(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                out = np.zeros((part.num_rows, 2, BUCKETS), np.float16)
                if len(data):
                    found = _features(data, offsets, words(data, offsets), prefix_hash(data))
                    for k, (buckets, bounds) in enumerate(found):
                        for i in range(part.num_rows):
                            own = buckets[bounds[i] : bounds[i + 1]]
                            out[i, k] = np.bincount(own, minlength=BUCKETS) * (100 / max(len(own), 1))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("y"), pa.array([x.tobytes() for x in out], pa.binary())], ["id", "y", "x"])

    fitted = rows.mapInArrow(frequencies, f"id {rows.schema['id'].dataType.simpleString()}, y double, x binary").toPandas().sort_values(["id", "y"])
    y = fitted["y"].to_numpy()
    if len(set(y)) < 2:
        return QualityModel(np.zeros((2, BUCKETS), np.float32), 0.0, 30.0)
    x = np.ones((len(y), 2 * BUCKETS + 1), np.float32)
    for row, value in zip(x, fitted.pop("x"), strict=True):
        row[:-1] = np.frombuffer(value, np.float16)
    fold = np.arange(len(y)) % 5 == 4
    if len(set(y[fold])) < 2 or len(set(y[~fold])) < 2:
        fold[:] = False
    w = _logistic(x, y, ~fold, 1e-4)
    inner = (x[:, :-1] @ w[:-1]).astype(np.float64)
    held = fold if fold.any() else ~fold
    scale = max(float(inner[held].std()), 1e-9)
    a, b = _logistic(np.stack([inner / scale, np.ones(len(y))], axis=1), y, held, 1e-3)
    return QualityModel(100 * w[:-1].reshape(2, BUCKETS), float(a) / scale, float(b))


QUALITY_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, probability double, kept boolean"
)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, the calibrated probability of good quality and the verdict for every whole text.

    Words are runs without ASCII white space. A null or empty text has no words and so fails. Repeated rows each get
    their own result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                out = _judge(data, offsets, shared.value)
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, out.values())], ["id", *out])

    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, {QUALITY_FIELDS}").withColumnRenamed("id", key)


def keep_good_documents(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules and the classifier."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch, text):
                yield part.filter(pa.array(_judge(data, offsets, shared.value)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document with a classifier fitted on the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return score_quality(docs, fit_quality_model(docs, read_table(spark, base_dir, "labels")))
