"""Personal data search. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from devicelens.llm.char_tagger import Tagger, gradients, new_tagger
from devicelens.llm.personal_data import KINDS, document_personal_data, find_personal_data, fit_tagger, labelled_examples, pattern_spans
from tests.llm.samples import SCHEMA, odd_documents, odd_texts, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(number)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), KINDS.index(kind), m.end()))
    return [(KINDS[k], s, e) for s, k, e in sorted(found)]


@pytest.fixture(scope="module")
def passages() -> list[str]:
    rng = random.Random(4)
    return [prose(rng, 60) for _ in range(80)]


@pytest.fixture(scope="module")
def model(passages) -> Tagger:
    return fit_tagger(labelled_examples(passages[:40]))


def test_patterns_match_their_plain_form():
    rng = random.Random(1)
    pieces = ["a@b.c", "@", ".", "x_", "1", "12", "255", "256", "4111 1111-1111 1111", "+", "+1 (555) 010-9999", "-", " ", "é", "%", "b.co", "(", "0"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pattern_spans(text) == plain_spans(text), text
    assert pattern_spans("x" * 300_000 + "@" + "1" * 300_000 + ".2") == [("email", 0, 600_003)]


def test_gradient_matches_differences():
    rng = np.random.default_rng(3)
    model = Tagger(*(part.astype(float) for part in new_tagger(3, 4, rng).parts()))
    codes, gold = rng.integers(0, 98, (3, 9)), rng.integers(0, 3, (3, 9))
    for part, slope in zip(model.parts(), gradients(model, codes, gold)[1], strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        part[at] += 1e-4
        above = gradients(model, codes, gold)[0]
        part[at] -= 2e-4
        below = gradients(model, codes, gold)[0]
        part[at] += 1e-4
        assert (above - below) / 2e-4 == pytest.approx(slope[at], rel=1e-3)


def test_tagger_finds_other_notations_in_unseen_passages(spark, model, passages):
    examples = labelled_examples(passages[40:], n=600, seed=8)
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(examples)], "doc_id int, text string")
    rows = {r["doc_id"]: {tuple(s) for s in r["all spans"]} for r in find_personal_data(docs, model).collect()}
    wanted = {(i, s) for i, (text, spans) in enumerate(examples) for s in spans if s[0] != "card" or luhn(re.sub("[^0-9]", "", text[s[1] : s[2]]))}
    found = {(i, s) for i, spans in rows.items() for s in spans}
    assert len(wanted & found) > 0.85 * len(wanted)
    assert len(wanted & found) > 0.9 * len(found)


def test_known_spans_stay_and_texts_without_any_are_left_alone(spark, model):
    rows = find_personal_data(odd_documents(spark), model).collect()
    assert len(rows) == len(odd_texts()) + 1
    assert not any(r["all spans"] or r["known spans"] for r in rows)
    far = "ta ko " * 20_000
    texts = [None, "", "mail a.b@c.example or +1 (555) 010-9999, 10.0.0.1", f"{far}ann@mail.example {far}", "call (555) 010-9999 now"]
    docs = spark.createDataFrame([(i, t, None, None, "?", "?", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in find_personal_data(docs, model).collect()}
    assert [tuple(s) for s in found[2]["known spans"]] == [("email", 5, 18), ("phone", 22, 39), ("ip", 41, 49)]
    assert [tuple(s) for s in found[3]["all spans"]] == [("email", 120_000, 120_016)]
    assert [tuple(s) for s in found[4]["all spans"]] == [("phone", 5, 19)]
    assert all(set(r["known spans"]) <= set(r["all spans"]) for r in found.values())
    assert find_personal_data(docs.limit(0), model).count() == 0


def test_digest_counts_known_spans(spark, tiny_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    rows = document_personal_data(spark, tiny_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        known = plain_spans(texts[row["doc_id"]] or "")
        written = [":".join(map(str, s)) for s in known]
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in known) for kind in KINDS]
        assert row["base_sha256"] == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row["spans"].split(",")) or not written
