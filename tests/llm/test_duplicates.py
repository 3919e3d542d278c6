from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from devicelens.llm.components import connected_components
from devicelens.llm.near_duplicates import near_duplicate_groups
from devicelens.llm.repeated_spans import SuffixOrder, recurring_suffixes, remove_repeats, repeated_spans
from tests.llm.samples import SCHEMA, odd_documents, words


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, size, percent):
    docs = odd_documents(spark)
    sets = {}
    for row in docs.collect():
        found = words(lower(row["text"]))
        sets[row["doc_id"]] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicate_groups(docs, shingle_words=size, min_percent=percent).collect()
    assert len(found) == docs.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}
    assert max(Counter(group.values()).values()) > 2


def test_large_groups_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr("devicelens.llm.near_duplicates.PART_ROWS", 4)
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base), *(" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(20, 40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = near_duplicate_groups(docs, shingle_words=3, min_percent=85)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(1, 21), 0), **dict.fromkeys(range(101, 130), 100), 201: 200}


def without_repeats(texts, n):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + n] for t in data for i in range(len(t) - n + 1))
    for t in data:
        gone = set()
        for i in range(len(t) - n + 1):
            if seen[t[i : i + n]] > 1:
                gone.update(range(i, i + n))
        spans = sum(i - 1 not in gone for i in gone)
        yield len(gone), spans, bytes(c for i, c in enumerate(t) if i not in gone)


def test_repeats_match_all_strings(spark):
    docs = odd_documents(spark)
    rows = remove_repeats(docs).collect()
    assert [c for c in docs.columns if c != "kept"] == [c for c in rows[0].asDict() if c not in ("kept", "removed")]
    expected = list(without_repeats([r["text"] for r in rows], 200))
    assert [(sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"])) for r in rows] == expected
    assert any(gone for gone, *_ in expected)


def test_text_left_has_no_broken_characters(spark):
    # Both first characters end in the same byte, which belongs to the shared string.
    texts = ["é" + "x" * 199 + "!", "©" + "x" * 199 + "?"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["kept"] for r in remove_repeats(docs, as_text=True).collect()} == {"!", "?"}


def test_very_frequent_anchors_give_the_same_spans(spark):
    docs = odd_documents(spark).selectExpr("xxhash64(doc_id, text) as row", "coalesce(text, '') as text")

    def spans(limit):
        out = {}
        for r in repeated_spans(docs, 200, group_rows=limit).collect():
            out[r["row"]] = {i for s in r["spans"] for i in range(s["start"], s["end"])}
        return out

    assert spans(1) == spans(100_000)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(none).count() == 0
    assert remove_repeats(none).count() == 0


@pytest.mark.parametrize("length", [1, 7, 8, 20])
@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffixes_are_sorted_within_groups(length, letters):
    rng = np.random.default_rng(length * letters)
    base = rng.integers(97, 97 + letters, 60).astype(np.uint8)
    texts = [base[i % 5 : 40 + i].copy() for i in range(11)]
    for text in texts:
        text[rng.integers(0, len(text))] = 255
    offsets = np.cumsum([0, *map(len, texts)])
    steps = np.concatenate([np.arange(len(t) - length + 1) for t in texts])
    owner = np.repeat(np.arange(11), [len(t) - length + 1 for t in texts])
    data, starts, groups = np.concatenate(texts), offsets[owner] + steps, owner // 4
    strings = [(g, data[s : s + length].tobytes()) for g, s in zip(groups, starts, strict=True)]

    order, new = SuffixOrder(data, starts, steps, length).sort(groups)
    found = [strings[i] for i in order]
    assert found == sorted(found)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]
    twice = {s for s, n in Counter(strings).items() if n > 1}
    places = np.arange(len(starts)).astype(np.uint64)
    assert recurring_suffixes(data, starts, steps, groups, places, length).tolist() == [s in twice for s in strings]
