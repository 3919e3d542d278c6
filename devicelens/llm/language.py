"""Language identification: the scripts of a word narrow its candidate languages, and a Viterbi path over
per-word scores, with a penalty for switching, labels the spans of mixed-language text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm.arrays import text_slices
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package

#: First code point of each range of scripts that separate languages; Latin, Greek, Cyrillic, Armenian, Hebrew,
#: Arabic, Indic, Thai to Georgian, Hangul, Latin and Greek extensions, kana, Han, Hangul, and what follows.
SCRIPT_STARTS = (0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x1100, 0x1E00, 0x3040, 0x3400, 0xAC00, 0xD7B0)
#: The extensions at 0x1E00 count as Latin and all Han as one script.
SCRIPT_OF_RANGE = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 0, 9, 10, 8, 10])
BUCKETS = 1 << 16
SWITCH_PENALTY = 15.0
#: Labelled texts per language that the scores are fitted on (all, where a language has fewer).
FIT_TEXTS = 3000
MIN_SCRIPT_SHARE = 0.01


@dataclass
class LanguageModel:
    """Log-probabilities of hashed letter trigrams and the scripts in use, per language in sorted order."""

    languages: list[str]
    scores: np.ndarray  # BUCKETS x languages
    scripts: np.ndarray  # scripts x languages, whether in use


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point below 0x34000: is it a letter, and its lower-case form. No letter stands higher."""
    chars = [chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(0x34000)]
    letters = np.array([c.isalpha() for c in chars])
    lower = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in chars], np.uint32)
    return letters, lower


def _letters(batch: pa.RecordBatch, offsets: np.ndarray, data: np.ndarray):
    """Trigram bucket and script of every letter, the words' first letters, and each text's first word.

    Also gives every word's first character, counted from the start of all texts, and its length.
    """
    is_letter, lower = _characters()
    # A byte that does not continue a character starts one.
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    points = np.minimum(points, len(lower) - 1)
    solid = is_letter[points]
    points = np.where(solid, lower[points], 32).astype(np.uint32)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cut = starts[:-1][starts[1:] > starts[:-1]]
    begins[cut] = solid[cut]
    before = np.concatenate([[32], points[:-1]]).astype(np.uint32)
    before[begins] = 32
    after = np.concatenate([points[1:], [32]]).astype(np.uint32)
    after[cut[cut > 0] - 1] = 32
    at = np.flatnonzero(solid)
    grams = before[at] * np.uint32(0x9E3779B1) + points[at] * np.uint32(0x85EBCA77) + after[at] * np.uint32(0xC2B2AE3D)
    grams = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    script = SCRIPT_OF_RANGE[np.searchsorted(SCRIPT_STARTS, points[at], side="right") - 1]
    first = np.flatnonzero(begins[at])
    lengths = np.diff(np.append(first, len(at)))
    return grams, script, first, lengths, at[first], np.searchsorted(at[first], starts), starts


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", fit_texts: int = FIT_TEXTS) -> LanguageModel:
    """Fit trigram scores on up to about ``fit_texts`` texts of each language, chosen by a hash of the text.

    Rows without a language are left out. Without any labelled row the model knows no language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, fit_texts / sizes[k]))]) if languages else None
    if share is None:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((11, 0), bool))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                if len(data) == 0:
                    continue
                grams, script, first, lengths, _, texts, _ = _letters(part, offsets, data)
                kinds, which = np.unique(np.array(part.column("lang").to_pylist()), return_inverse=True)
                owner = np.repeat(np.repeat(which, np.diff(texts)), lengths)
                for i, kind in enumerate(kinds):
                    for base, values in ((0, grams[owner == i]), (BUCKETS, script[owner == i])):
                        keys, n = np.unique(values, return_counts=True)
                        yield pa.RecordBatch.from_pydict(
                            {"lang": pa.array([str(kind)] * len(keys), pa.string()), "feature": keys.astype(np.int64) + base, "n": n.astype(np.int64)}
                        )

    counts = sample.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BUCKETS + 11, len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:BUCKETS] + 0.05, table[BUCKETS:]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(0)).astype(np.float32),
        scripts > MIN_SCRIPT_SHARE * np.maximum(scripts.sum(0), 1),
    )


def _best_path(emitted: np.ndarray, texts: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word on its text's best path; all texts advance together, one word a step."""
    counts = np.diff(texts)
    order = np.argsort(-counts, kind="stable")
    first, counts = texts[:-1][order], counts[order]
    states = np.arange(emitted.shape[1])
    came = np.zeros(emitted.shape, np.uint8 if len(states) < 256 else np.int32)
    score = np.zeros((len(counts), len(states)), np.float32)
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")
    for t, m in enumerate(active):
        rows, now = first[:m] + t, score[:m]
        if t:
            best = now.argmax(1)
            switched = now[np.arange(m), best] - penalty
            stay = now >= switched[:, None]
            came[rows] = np.where(stay, states, best[:, None])
            now = np.where(stay, now, switched[:, None])
        score[:m] = now + emitted[rows]
    label = np.zeros(len(emitted), np.int64)
    state = score.argmax(1)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        rows = first[:m] + t
        label[rows] = state[:m]
        state[:m] = came[rows, state[:m]] if t else state[:m]
    return label


LANGUAGE_FIELDS = "lang_pred string, score double, spans array<struct<start:int,length:int,lang:string>>"


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The main language of every whole text, its share of the letters, and the spans of each language.

    Returns ``key``, ``lang_pred``, ``score`` and ``spans`` (start and length in characters, from a span's first
    word to the next span). A null text, one without letters, and any text under a model without languages gives
    ``und``, 0 and no spans. Ties go to the language that sorts first. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())])

    def label(batches):
        known = shared.value
        n_lang = len(known.languages)
        names = np.array([*known.languages, "und"], object)
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                n = part.num_rows
                weight = np.zeros((n, max(n_lang, 1)))
                spans = pa.array([[]] * n, pa.list_(span))
                if n_lang and len(data):
                    grams, script, first, lengths, begins, texts, starts = _letters(part, offsets, data)
                    if len(first):
                        emitted = np.add.reduceat(known.scores[grams], first, axis=0)
                        allowed = known.scripts[script[first]]
                        emitted[~allowed & allowed.any(1)[:, None]] = -1e4
                        emitted[~allowed.any(1)] = 0
                        path = _best_path(emitted, texts, penalty)
                        owner = np.repeat(np.arange(n), np.diff(texts))
                        weight = np.bincount(owner * n_lang + path, lengths, n * n_lang).reshape(n, n_lang)
                        new = np.ones(len(path), bool)
                        new[1:] = (path[1:] != path[:-1]) | (owner[1:] != owner[:-1])
                        at = np.flatnonzero(new)
                        whose = owner[at]
                        ends = np.append(begins[at[1:]], starts[-1])
                        ends = np.minimum(ends, starts[1:][whose])
                        spans = pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(whose, np.arange(n + 1)), pa.int32()),
                            pa.StructArray.from_arrays(
                                [pa.array((begins[at] - starts[whose]).astype(np.int32)), pa.array((ends - begins[at]).astype(np.int32)), pa.array(names[path[at]], pa.string())],
                                fields=list(span),
                            ),
                        )
                total = weight.sum(1)
                best = np.where(total > 0, weight.argmax(1), n_lang)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names[best], pa.string()), pa.array(weight.max(1) / np.maximum(total, 1)), spans],
                    ["id", "lang_pred", "score", "spans"],
                )

    return rows.mapInArrow(label, f"id {rows.schema['id'].dataType.simpleString()}, {LANGUAGE_FIELDS}").withColumnRenamed("id", key)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document with scores learned from three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans")
    )
