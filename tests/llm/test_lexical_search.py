from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from devicelens.llm import lexical_search
from devicelens.llm.lexical_search import search_words
from tests.llm.samples import odd_documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    length = sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return out


@pytest.mark.parametrize(("part", "stretch", "query_bytes"), [(65_536, 2048, 8_000_000), (16, 4, 3000)])
def test_ranks_match_plain_scoring(spark, monkeypatch, part, stretch, query_bytes):
    monkeypatch.setattr(lexical_search, "PART_ROWS", part)
    monkeypatch.setattr(lexical_search, "STRETCH", stretch)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    docs = odd_documents(spark)
    rng = random.Random(5)
    texts = [t for t in odd_texts() if t]
    items = [(i, " ".join(rng.choices(re.split(r"\s+", " ".join(rng.choices(texts, k=3))), k=rng.randint(1, 40)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "...!"), (43, "É é ÉÉ 中文 x"), (44, "nowhere"), (45, texts[0])]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = search_words(docs, queries, k=5)
    expected = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], items, 5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_tables_have_no_hits(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "ta ko")], "item_id long, text string")
    assert search_words(docs.limit(0), items).count() == 0
    assert search_words(docs, items.limit(0)).count() == 0
