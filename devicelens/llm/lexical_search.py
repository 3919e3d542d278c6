"""Ranked word search over a whole corpus for a set of queries.

One pass over the texts writes a narrow index: the queries' words in every document and how often they occur. Each task
then ranks its part of the index. The scores of rare words are summed first, list by list; the sums then act as one more
list with a known bound while the lists of frequent words are read document by document, skipping what can't reach the top.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devicelens.llm.arrays import LOWER, prefix_hash, span_hash, text_slices, words
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package, work_table

HITS = 50
#: Query texts that are searched for at once; more queries take more passes over the texts.
QUERY_BYTES = 8_000_000
#: Documents whose word lists are held at once, and the stretch of them that is skipped or read as a whole.
PART_ROWS = 65_536
STRETCH = 2048
#: A word is frequent if more than one in this many documents holds it.
FREQUENT_ONE_IN = 32

#: Bytes between words: all of ASCII but letters and digits.
GAPS = np.ones(256, bool)
GAPS[128:] = False
GAPS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = False


@dataclass
class Queries:
    """The distinct words of some queries: their text, their hashes in ascending order, and each query's words."""

    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words_of: list[np.ndarray]


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many spans, one after the other."""
    ends = np.cumsum(lengths)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def read_queries(texts: list[str | None]) -> Queries:
    column = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.large_string())})
    parts = [(LOWER[data], offsets) for _, data, offsets in text_slices(column, max_bytes=1 << 62)]
    data, offsets = parts[0] if parts else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    starts, ends, first = words(data, offsets, GAPS)
    hashes, at, which = np.unique(span_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True)
    lengths = (ends - starts)[at]
    flat = _gather(data, starts[at], lengths)
    return Queries(hashes, flat, np.cumsum(lengths) - lengths, lengths, [np.unique(which[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])


def _index(docs: DataFrame, queries: Queries, key: str, text: str) -> DataFrame:
    """``key``, number of words, and the queries' words with their counts, for every document."""

    def look_up(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data = LOWER[data]
        starts, ends, first = words(data, offsets, GAPS)
        if len(starts) == 0 or len(queries.hashes) == 0:
            none = np.zeros(0, np.int64)
            return np.diff(first), np.zeros(len(offsets), np.int64), none, none
        hashes = span_hash(prefix_hash(data), starts, ends)
        found = np.minimum(np.searchsorted(queries.hashes, hashes), len(queries.hashes) - 1)
        hit = np.flatnonzero((queries.hashes[found] == hashes) & (queries.lengths[found] == ends - starts))
        lengths = queries.lengths[found[hit]]
        same = _gather(data, starts[hit], lengths) == _gather(queries.data, queries.starts[found[hit]], lengths)
        if not same.all():  # another word with the hash of a query's
            hit = np.delete(hit, np.unique(np.repeat(np.arange(len(hit)), lengths)[~same]))
        owner = np.searchsorted(first, hit, side="right") - 1
        pairs, counts = np.unique(owner * len(queries.hashes) + found[hit], return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(len(offsets)) * len(queries.hashes))
        return np.diff(first), bounds, pairs % len(queries.hashes), counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                n, bounds, which, counts = look_up(data, offsets)
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (which, counts)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(n, pa.int64()), *lists], ["id", "size", "words", "counts"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, size long, words array<int>, counts array<int>")


class _Top:
    """The best documents of one query so far, and the least score that can still enter."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


class _Part:
    """The word lists of some documents, by word and then place, with the score of every entry."""

    def __init__(self, table: pa.Table, weights: np.ndarray, documents: int, all_words: int) -> None:
        self.ids = table.column("id").to_numpy()
        which, counts = (table.column(c).combine_chunks() for c in ("words", "counts"))
        place = np.repeat(np.arange(len(self.ids)), which.value_lengths().to_numpy())
        which, counts = which.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        # Python's whole numbers, as the product may pass 64 bits.
        length = 50 + (50 * documents * table.column("size").to_numpy().astype(object) // max(1, all_words)).astype(np.int64)
        order = np.argsort(which, kind="stable")
        self.place = place[order]
        scores = weights[which] * (1_000_000_000 * counts // (1000 * counts + 20 * length[place]))
        self.scores = scores[order]
        self.first = np.searchsorted(which[order], np.arange(len(weights) + 1))
        self.stretches = -(-len(self.ids) // STRETCH)
        self.bounded: dict[int, tuple] = {}

    def in_stretches(self, place: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A list with the first entry and the highest score of every stretch."""
        cuts = np.searchsorted(place, np.arange(self.stretches + 1) * STRETCH)
        highest = np.zeros(self.stretches, np.int64)
        full = np.flatnonzero(np.diff(cuts))
        if len(full):
            highest[full] = np.maximum.reduceat(scores, cuts[full])
        return place, scores, cuts, highest

    def rank(self, query: np.ndarray, top: _Top) -> None:
        sizes = self.first[query + 1] - self.first[query]
        frequent = sizes * FREQUENT_ONE_IN > len(self.ids)
        rare = [slice(self.first[w], self.first[w + 1]) for w in query[~frequent]]
        lists = []
        if rare:
            place, at = np.unique(np.concatenate([self.place[r] for r in rare]), return_inverse=True)
            sums = np.zeros(len(place), np.int64)
            np.add.at(sums, at, np.concatenate([self.scores[r] for r in rare]))
            lists.append(self.in_stretches(place, sums))
        for w in query[frequent]:
            if w not in self.bounded:
                entries = slice(self.first[w], self.first[w + 1])
                self.bounded[w] = self.in_stretches(self.place[entries], self.scores[entries])
            lists.append(self.bounded[w])
        if not lists:
            return
        bounds = np.stack([highest for *_, highest in lists])
        for stretch in np.flatnonzero(bounds.sum(axis=0) >= top.least):
            if bounds[:, stretch].sum() >= top.least:  # the least may have risen since
                self._read(lists, bounds[:, stretch], stretch, top)

    def _read(self, lists: list[tuple], bounds: np.ndarray, stretch: int, top: _Top) -> None:
        """Score what can reach the top in one stretch."""
        order = np.argsort(bounds, kind="stable")
        below = np.cumsum(bounds[order])
        # A document that is only in the first lists can't reach the top; these are only looked into for others.
        skipped = int(np.searchsorted(below, top.least))
        total = np.zeros(STRETCH, np.int64)
        base = stretch * STRETCH
        for i in order[skipped:]:
            place, scores, cuts, _ = lists[i]
            entries = slice(cuts[stretch], cuts[stretch + 1])
            total[place[entries] - base] += scores[entries]
        left = np.flatnonzero(total)
        for n in range(skipped - 1, -1, -1):
            left = left[total[left] + below[n] >= top.least]
            place, scores, cuts, _ = lists[order[n]]
            if not len(left) or cuts[stretch] == cuts[stretch + 1]:
                continue
            entries = slice(cuts[stretch], cuts[stretch + 1])
            at = np.minimum(np.searchsorted(place[entries], left + base), entries.stop - entries.start - 1)
            total[left] += np.where(place[entries][at] == left + base, scores[entries][at], 0)
        left = left[total[left] >= top.least]
        top.add(self.ids[left + base], total[left])


def _search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query`` (its place), ``id`` and ``score`` of the best documents of every part of the index."""
    documents, all_words = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = index.select(F.explode("words").alias("word")).groupBy("word").count().collect()
    weights = np.zeros(len(queries.hashes), np.int64)
    for word, n in held:
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [_Top(k) for _ in queries.words_of]
        waiting: list[pa.RecordBatch] = []

        def rank() -> None:
            part = _Part(pa.Table.from_batches(waiting), weights, documents, all_words)
            for query, top in zip(queries.words_of, tops, strict=True):
                part.rank(query, top)
            waiting.clear()

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= PART_ROWS:
                rank()
        if waiting:
            rank()
        which = np.repeat(np.arange(len(tops)), [len(top.ids) for top in tops])
        ids, scores = (np.concatenate([getattr(top, part) for top in tops] or [which]) for part in ("ids", "scores"))
        yield pa.RecordBatch.from_pydict({"query": which.astype(np.int32), "id": ids.astype(np.int64), "score": scores.astype(np.int64)})

    return index.where("id is not null and size(words) > 0").mapInArrow(run, "query int, id long, score long")


def search_words(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", k: int = HITS) -> DataFrame:
    """``item_key``, ``rank`` from 1, ``key`` and ``score`` of the ``k`` documents that match each item's words best.

    Words are runs of letters, digits and characters beyond ASCII; only A-Z is lower-cased. Rare words weigh more,
    repeats count for less each time and words in long documents for less; scores are whole numbers, ties go to the smaller
    key, and documents without any of the words are left out. Null and empty texts have no words, so such items have no
    result. Rows are documents of their own even if they repeat; those without a key count but are not returned. A
    repeated item is searched once; items that share a key but not their text are ranked apart. Keys of documents are whole numbers.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / QUERY_BYTES))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        queries = read_queries([r["text"] for r in rows])
        found = _search(work_table(_index(docs, queries, key, text), "word-index"), queries, k)
        names = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)], f"query int, item {items.schema['item'].dataType.simpleString()}")
        # First within shares of the documents, so that no task reads what all parts found for a query.
        for share in ([F.pmod(F.xxhash64("id"), F.lit(64))], []):
            best = F.row_number().over(Window.partitionBy("query", *share).orderBy(F.desc("score"), "id"))
            found = found.withColumn("rank", best).where(F.col("rank") <= k)
        found = found.join(names, "query").select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")
        out = found if out is None else out.unionAll(found)
    return out


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_words(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
