from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from devicelens.llm.class_lm import best_classes, class_count, exchange, score_texts
from devicelens.llm.language import LanguageModel, fit_language_model, identify_languages
from devicelens.llm.quality import fit_quality_model, keep_good_documents, score_quality
from tests.llm.samples import SCHEMA, odd_documents, prose, words

TONGUES = {"aa": "ta ko mi re su na lo", "bb": "rek tos lim gra sten bur", "cc": "мо ри ска тель но да"}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 30, TONGUES[k]), k) for i in range(150) for k in TONGUES]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = fit_language_model(docs.where("doc_id < 100"))
    found = identify_languages(docs.where("doc_id >= 100"), model).withColumnRenamed("doc_id", "n")
    assert {r["lang_pred"] for r in found.collect()} == set(TONGUES)
    texts = docs.where("doc_id >= 100").collect()
    one = identify_languages(spark.createDataFrame([(f"{r['lang']}{i}", r["text"]) for i, r in enumerate(texts)], "doc_id string, text string"), model)
    assert all(r["doc_id"].startswith(r["lang_pred"]) and r["score"] > 0.9 for r in one.collect())

    first, second = prose(rng, 40, TONGUES["aa"]), prose(rng, 30, TONGUES["bb"])
    mixed = spark.createDataFrame([(1, f"{first} {second}")], "doc_id int, text string")
    (row,) = identify_languages(mixed, model).collect()
    assert [s["lang"] for s in row["spans"]] == ["aa", "bb"]
    assert row["spans"][1]["start"] == len(first) + 1
    assert sum(s["length"] for s in row["spans"]) == len(first) + 1 + len(second)


def test_only_letters_tell_a_language(spark):
    rows = [(i, "ta ko mi re su na " * 5, "xx") for i in range(4)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    flag = "\U0001f3f4\U000e0067\U000e0062\U000e0065\U000e006e\U000e0067\U000e007f 12"
    odd = spark.createDataFrame([(1, flag), (2, "\U0003ffff"), (3, "ta ko")], "doc_id int, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(odd, model).collect()} == {1: "und", 2: "und", 3: "xx"}


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(found) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[r["doc_id"]] or "")) for r in found)
    none = spark.createDataFrame([], SCHEMA)
    assert isinstance(fit_language_model(none), LanguageModel)
    assert {r["lang_pred"] for r in identify_languages(docs, fit_language_model(none)).collect()} == {"und"}


def repeated_words(found):
    windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    return len({j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)})


def test_quality_counts_match_plain_python(spark):
    docs = odd_documents(spark)
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    found = score_quality(docs, model).collect()
    assert len(found) == docs.count()
    for r in found:
        text = texts[r["doc_id"]] or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeated_words(w))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(w) < 20 or 100 * expected[-1] > 30 * len(w))
        assert r["kept"] == (not r["base_failed"])
    assert keep_good_documents(docs, model).columns == docs.columns


def test_quality_of_held_out_documents(spark):
    rng = random.Random(5)
    good = [(i, prose(rng, 60), 1) for i in range(0, 400, 2)]
    bad = [(i, " ".join(w + "$%" for w in prose(rng, 60).upper().split()), 0) for i in range(1, 400, 2)]
    docs = spark.createDataFrame(good + bad, "doc_id int, text string, quality int")
    model = fit_quality_model(docs, docs.where("doc_id < 300").select("doc_id", "quality"))
    found = score_quality(docs, model).join(docs.select("doc_id", "quality"), "doc_id").where("doc_id >= 300").collect()
    assert all(r["kept"] == (r["quality"] == 1) for r in found)


def test_class_model_scores(spark):
    rng = random.Random(7)
    docs = odd_documents(spark).select("doc_id", "text")
    more = [(1000 + i, prose(rng, 80, TONGUES[("aa", "bb")[i % 2]])) for i in range(300)]
    docs = docs.unionAll(spark.createDataFrame(more, docs.schema))
    found = score_texts(docs, F.col("doc_id") % 4 == 0).collect()
    texts = {r["doc_id"]: [x.lower() for x in words(r["text"])] + [None] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r["doc_id"] % 4 for w in texts[r["doc_id"]])
    total = sum(counts.values())
    assert len(found) == docs.count()
    for r in found:
        own = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), abs_tol=1e-6)
    held_out = [r for r in found if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_class_model_without_training_texts(spark):
    docs = odd_documents(spark)
    assert {r["n_known"] for r in score_texts(docs, F.lit(True)).collect()} == {0}
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_exchange_finds_alternating_groups():
    bigrams = np.zeros((8, 8))
    for i in range(8):
        for j in range(8):
            bigrams[i, j] = 50 if (i < 4) != (j < 4) else 1
    found = exchange(bigrams, 2)
    assert len(set(found[:4])) == 1
    assert len(set(found[4:])) == 1
    assert found[0] != found[4]


def test_words_move_to_the_class_of_highest_likelihood():
    rng = np.random.default_rng(4)
    ends, n = 4, 30  # three classes and the end of a text
    old = rng.integers(-1, ends - 1, n)
    word, beside = np.divmod(np.unique(rng.integers(0, n * 2 * ends, 120)), 2 * ends)
    times = rng.integers(1, 9, len(word)).astype(float)
    table = rng.integers(300, 900, (ends, ends)).astype(float)
    found = best_classes(table, word, beside, times, old)
    f = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    for w in set(word.tolist()):
        rows, columns = np.zeros(ends), np.zeros(ends)
        for b, t in zip(beside[word == w], times[word == w], strict=True):
            (rows if b < ends else columns)[b % ends] += t
        likelihood = []
        for c in range(ends - 1):
            parts = 0.0
            sign = 0 if c == old[w] else 1
            for line, own in ((table[c], rows), (table[:, c], columns)):
                low = line - own * (1 - sign)
                parts += f(low + own) - f(low) - f(low.sum() + own.sum()) + f(low.sum())
            likelihood.append(parts)
        assert math.isclose(likelihood[found[w]], max(likelihood), abs_tol=1e-6)


def test_rare_words_get_classes_of_their_own_kind(spark):
    # Two kinds of rare words alternate with each other; no frequent word tells them apart.
    rng = random.Random(9)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(700)}" for i in range(60)) for _ in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    held_out = [r for r in score_texts(docs, F.col("doc_id") % 7 == 0).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > 0.2  # a certain kind is worth log10(2) = 0.3 a word
    assert class_count(400_000) > class_count(80_000) > 8
