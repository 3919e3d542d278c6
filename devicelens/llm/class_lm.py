"""A Brown class-based bigram model: exchange clustering puts words into classes, and texts are scored by class
transitions and word emissions.

The most frequent words are clustered first, by exchange on their bigrams. All others join the class that suits their
neighbours best, and then every word is exchanged against the class totals of the whole corpus, half of the words at a
time. The number of classes grows with the vocabulary. Texts are packed into blocks with a vocabulary of their own, so that what is shuffled are
counts of words in blocks, not single tokens. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm.arrays import LOWER, prefix_hash, span_hash, text_slices, words
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package, work_dir

EXCHANGE_ROUNDS = 10
#: Rounds in which half of all words may move.
CORPUS_ROUNDS = 4
END = np.uint64(1)
BLOCK_TOKENS = 700_000
#: Distinct words of blocks that one task counts together, on average.
PART_WORDS = 400_000

BLOCK = "block long, ids array<{id}>, held_out array<boolean>, sizes binary, tokens binary, words binary, counts binary"


def _array(value: pa.Scalar | bytes, kind: type) -> np.ndarray:
    return np.frombuffer(value.as_buffer() if isinstance(value, pa.Scalar) else value, kind)


def _planes(tokens: np.ndarray) -> bytes:
    """Whole numbers as all their first bytes, then all second ones and so on, which compresses well."""
    return tokens.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(value: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(value, np.uint8).reshape(4, -1).T).view("<i4").reshape(-1)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """One block at a time; its ids stay in Arrow."""
    for batch in batches:
        for i in range(batch.num_rows):
            part = batch.slice(i, 1)
            ids = part.schema.get_field_index("ids")
            yield (part.remove_column(ids) if ids >= 0 else part).to_pylist()[0] | {"ids": part.column(ids)[0].values if ids >= 0 else None}


def _pack(parts: list, block: int, id_type: pa.DataType) -> pa.RecordBatch:
    """One row for some texts: their tokens as positions in the sorted vocabulary, with its counts in training texts."""
    ids = pa.concat_arrays([p[0] for p in parts])
    held_out = np.concatenate([p[1] for p in parts])
    sizes = np.concatenate([p[2] for p in parts])
    vocabulary, tokens = np.unique(np.concatenate([p[3] for p in parts]), return_inverse=True)
    counts = np.bincount(tokens[np.repeat(~held_out, sizes)], minlength=len(vocabulary))
    one = lambda x, kind: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x.cast(kind))
    data = [sizes.astype(np.int32).tobytes(), _planes(tokens), vocabulary.tobytes(), counts.astype(np.int32).tobytes()]
    return pa.RecordBatch.from_arrays(
        [pa.array([block]), one(ids, id_type), one(pa.array(held_out), pa.bool_()), *(pa.array([x], pa.binary()) for x in data)],
        ["block", "ids", "held_out", "sizes", "tokens", "words", "counts"],
    )


def _blocks(docs: DataFrame) -> DataFrame:
    def pack(batches):
        block, parts, n = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                data = LOWER[data]
                starts, ends, texts = words(data, offsets)
                hashes = span_hash(prefix_hash(data), starts, ends) if len(data) else np.zeros(0, np.uint64)
                hashes = np.insert(hashes, texts[1:], END)
                parts.append((part.column("id"), part.column("held_out").to_numpy(zero_copy_only=False), np.diff(texts) + 1, hashes))
                n += len(hashes)
                if n >= BLOCK_TOKENS:
                    yield _pack(parts, block, part.column("id").type)
                    block, parts, n = block + 1, [], 0
        if parts:
            yield _pack(parts, block, parts[0][0].type)

    return docs.mapInArrow(pack, BLOCK.format(id=docs.schema["id"].dataType.simpleString()))


def class_count(distinct: int) -> int:
    """Classes for a vocabulary: the cube root of its size, so that the table of class pairs stays smaller than it."""
    return max(8, round(distinct ** (1 / 3)))


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _added(x: np.ndarray, n: np.ndarray | float) -> np.ndarray:
    return _entropy(x + n) - _entropy(x)


def exchange(bigrams: np.ndarray, clusters: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """Move each word to the cluster that most raises the likelihood of a class bigram model, until none moves.

    Words come in order of frequency and start in turn in each cluster.
    """
    n = len(bigrams)
    cluster = np.arange(n) % clusters
    one = np.eye(clusters)[cluster]
    follows, leads = bigrams @ one, one.T @ bigrams
    table = one.T @ follows
    for _ in range(rounds):
        moved = False
        for w in range(n):
            old = cluster[w]
            after, before, self_pairs = follows[w].copy(), leads[:, w].copy(), bigrams[w, w]
            after[old] -= self_pairs
            before[old] -= self_pairs
            base = table.copy()
            base[old] -= after
            base[:, old] -= before
            base[old, old] -= self_pairs
            own = base.diagonal()
            gains = _added(base, after).sum(axis=1) + _added(base, before[:, None]).sum(axis=0)
            gains += _added(own, after + before + self_pairs) - _added(own, after) - _added(own, before)
            gains -= _added(base.sum(axis=1) + before, after.sum() + self_pairs) + _added(base.sum(axis=0) + after, before.sum() + self_pairs)
            new = int(np.argmax(gains))
            if gains[new] <= gains[old] + 1e-9:
                continue
            base[new] += after
            base[:, new] += before
            base[new, new] += self_pairs
            table, cluster[w], moved = base, new, True
            follows[:, old] -= bigrams[:, w]
            follows[:, new] += bigrams[:, w]
            leads[old] -= bigrams[w]
            leads[new] += bigrams[w]
        if not moved:
            break
    return cluster


def best_classes(table: np.ndarray, word: np.ndarray, beside: np.ndarray, times: np.ndarray, old: np.ndarray) -> np.ndarray:
    """For each word the class that most raises the likelihood, while all others stay in theirs.

    ``table`` counts pairs of classes, the last of which is the end of a text. A word, in ascending order, stands
    ``times`` before class ``beside``, or after it if the number of classes is added. ``old`` has the words' classes,
    whose counts include them, or -1.
    """
    ends = len(table)
    pairs = np.concatenate([table.T, table])[:, :-1]
    once = _added(pairs, 1.0)
    totals = [table.sum(axis=1)[:-1], table.sum(axis=0)[:-1]]
    new = old.copy()
    size = np.bincount(word, minlength=len(old))
    first = np.cumsum(size) - size
    order = np.argsort(-size, kind="stable")[: np.count_nonzero(size)]
    count = np.stack([np.bincount(word[side], times[side], len(old)) for side in (beside < ends, beside >= ends)])
    for at in range(0, len(order), 4096):
        own = order[at : at + 4096]
        gains = np.zeros((len(own), ends - 1))
        for k in range(size[own[0]]):
            own_k = own[: np.searchsorted(-size[own], -k)]
            entry = first[own_k] + k
            n, kind = times[entry], beside[entry]
            gains[: len(own_k)] += once[kind]
            more = np.flatnonzero(n > 1)
            gains[more] += _added(pairs[kind[more]] + 1, n[more, None] - 1.0)
            placed = np.flatnonzero(old[own_k] >= 0)
            here, n = pairs[kind[placed], old[own_k[placed]]], n[placed]
            gains[placed, old[own_k[placed]]] += _added(here - n, n) - _added(here, n)
        placed = np.flatnonzero(old[own] >= 0)
        for total, n in zip(totals, count[:, own], strict=True):
            gains -= _added(total, n[:, None])
            here, n = total[old[own[placed]]], n[placed]
            gains[placed, old[own[placed]]] -= _added(here - n, n) - _added(here, n)
        best = gains.argmax(axis=1)
        stay = np.maximum(old[own], 0)
        rows = np.arange(len(own))
        new[own] = np.where((old[own] >= 0) & (gains[rows, best] <= gains[rows, stay] + 1e-9), old[own], best)
    return new


def _frequent_words(blocks: DataFrame) -> tuple[np.ndarray, int]:
    """The words with the highest counts in training texts, most frequent first, and the number of classes."""

    def spread(batches):
        for batch in batches:
            for found, counts in zip(batch.column("words"), batch.column("counts"), strict=True):
                found, counts = _array(found, np.int64), _array(counts, np.int32)
                seen = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(found[seen]), pa.array(counts[seen].astype(np.int64))], ["word", "n"])

    counts = blocks.select("words", "counts").mapInArrow(spread, "word long, n long").where(F.col("word") != int(END))
    classes = class_count(counts.agg(F.approx_count_distinct("word")).first()[0])
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(max(512, 4 * classes)).toPandas()
    return top["word"].to_numpy(np.int64).view(np.uint64), classes


def _values_at(vocabulary: np.ndarray, frequent: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each word of ``vocabulary`` its value if it is frequent, else -1."""
    of_word = np.full(len(vocabulary), -1)
    at = np.searchsorted(vocabulary, frequent)
    there = at < len(vocabulary)
    there[there] = vocabulary[at[there]] == frequent[there]
    of_word[at[there]] = value[there]
    return of_word


def _last_known(known: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Position of the last known token before each one in its text, or -1."""
    at = np.maximum.accumulate(np.where(known, np.arange(len(known)), -1))
    at = np.concatenate([[-1], at[:-1]])
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.where(at >= first, at, -1)


def _frequent_bigrams(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often one frequent word is the next one after another, whatever stands between."""
    n = len(frequent)

    def count(batches):
        table = np.zeros(n * n, np.int64)
        for row in _rows(batches):
            sizes, tokens = _array(row["sizes"], np.int32), _from_planes(row["tokens"])
            found = _values_at(_array(row["words"], np.uint64), frequent, np.arange(n))[tokens]
            before = _last_known(found >= 0, sizes)
            use = (found >= 0) & (before >= 0) & ~np.repeat(np.array(row["held_out"], bool), sizes)
            table += np.bincount(found[before[use]] * n + found[use], minlength=n * n)
        cell = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(table[cell])], ["cell", "n"])

    out = np.zeros(n * n)
    if n:
        cells = blocks.select("held_out", "sizes", "tokens", "words").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        out[cells["cell"]] = cells["n"]
    return out.reshape(n, n)


def _classes(row: dict) -> np.ndarray:
    return _array(b"".join(p["classes"] for p in row["parts"]), np.uint16).astype(np.int64)


def _place_words(blocks: DataFrame, table: np.ndarray, turn: int, frequent: np.ndarray, cluster: np.ndarray) -> DataFrame:
    """``blocks`` with ``parts``: the corpus count and the class of each word of the vocabulary; also ``distinct``.

    Without ``parts``, the frequent words have their clusters and all others are placed; else those whose ``turn`` it is
    may move. ``table`` counts the pairs of classes so far.
    """
    total = blocks.agg(F.sum(F.octet_length("words") / 8)).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1.0, total / PART_WORDS))))
    limits = np.array([i << (64 - bits) for i in range(1, 1 << bits)], np.uint64)
    end_class, kinds = len(table) - 1, 2 * len(table)

    def split(batches):
        for row in _rows(batches):
            sizes, tokens = _array(row["sizes"], np.int32), _from_planes(row["tokens"])
            vocabulary, counts = _array(row["words"], np.uint64), _array(row["counts"], np.int32)
            if "parts" in row:
                old = _classes(row)
                moving = (vocabulary >> np.uint64(7)) % np.uint64(2) == turn % 2
            else:
                old = _values_at(vocabulary, frequent, cluster)
                moving = old < 0
            old[vocabulary == END] = end_class
            moving &= vocabulary != END
            kind = old[tokens]
            use = np.flatnonzero(~np.repeat(np.array(row["held_out"], bool), sizes) & moving[tokens])
            before = _last_known(kind >= 0, sizes)[use]
            after = len(tokens) - 1 - _last_known((kind >= 0)[::-1], sizes[::-1])[::-1][use]
            beside = np.concatenate([kind[after], np.where(before >= 0, kind[before], end_class) + len(table)])
            entries, times = np.unique(np.tile(tokens[use].astype(np.int64), 2) * kinds + beside, return_counts=True)
            cuts = [0, *np.searchsorted(vocabulary, limits), len(vocabulary)]
            ends = np.searchsorted(entries, np.array(cuts) * kinds)
            n = np.bincount(entries // kinds, minlength=len(vocabulary))
            spans, inner = list(zip(cuts, cuts[1:], strict=False)), list(zip(ends, ends[1:], strict=False))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": list(range(len(spans))),
                    "block": [row["block"]] * len(spans),
                    "words": [vocabulary[a:b].tobytes() for a, b in spans],
                    **{name: [_planes(x[a:b]) for a, b in spans] for name, x in (("counts", counts), ("old", old), ("n", n))},
                    **{name: [_planes(x[a:b]) for a, b in inner] for name, x in (("beside", entries % kinds), ("times", times))},
                }
            )

    def settle(found: pa.Table) -> pa.Table:
        columns = {c: [_from_planes(x.as_py()) for x in found.column(c)] for c in ("counts", "old", "n", "beside", "times")}
        words = [_array(x, np.uint64) for x in found.column("words")]
        vocabulary, which = np.unique(np.concatenate(words), return_inverse=True)
        totals = np.bincount(which, np.concatenate(columns["counts"]), len(vocabulary)).astype(np.int64)
        old = np.full(len(vocabulary), -1)
        old[which] = np.concatenate(columns["old"])
        entries = np.repeat(which, np.concatenate(columns["n"])) * kinds + np.concatenate(columns["beside"])
        entries, same = np.unique(entries, return_inverse=True)
        times = np.bincount(same, np.concatenate(columns["times"]), len(entries))
        # Words of held-out texts alone stay without neighbours; their class is never used.
        classes = np.maximum(best_classes(table, entries // kinds, entries % kinds, times, old), 0).astype(np.uint16)
        cuts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        parts = [which[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        distinct = np.zeros(len(parts), np.int64)
        distinct[0] = (totals > 0).sum()
        return pa.table(
            {
                "part": found.column("part"),
                "block": found.column("block"),
                "totals": pa.array([totals[p].tobytes() for p in parts], pa.binary()),
                "classes": pa.array([classes[p].tobytes() for p in parts], pa.binary()),
                "distinct": distinct,
            }
        )

    planes = ", ".join(f"{c} binary" for c in ("words", "counts", "old", "n", "beside", "times"))
    parts = blocks.drop("ids").mapInArrow(split, f"part long, block long, {planes}")
    parts = parts.groupBy("part").applyInArrow(settle, "part long, block long, totals binary, classes binary, distinct long")
    found = parts.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals", "classes"))).alias("parts"), F.sum("distinct").alias("distinct"))
    return blocks.drop("parts", "distinct").join(found, "block")


def _tokens(row: dict) -> tuple[np.ndarray, ...]:
    """Of a block's tokens: corpus count, class, and the class before, which is that of the last known word or -1."""
    sizes, tokens = _array(row["sizes"], np.int32), _from_planes(row["tokens"])
    count = _array(b"".join(p["totals"] for p in row["parts"]), np.int64)[tokens]
    kind = _classes(row)[tokens]
    before = _last_known(count > 0, sizes)
    return sizes, count, kind, np.where(before >= 0, kind[before], -1)


@dataclass
class ClassModel:
    """Log10 probabilities of a known word's class and of an unknown word after each class, and class totals."""

    transition: np.ndarray
    unknown: np.ndarray
    totals: np.ndarray
    tokens: int
    distinct: int


def _class_pairs(resolved: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows another in training texts; the last column counts words that occur once."""

    def count(batches):
        table = np.zeros(classes * (classes + 1), np.int64)
        for row in _rows(batches):
            sizes, count, kind, before = _tokens(row)
            before = before % classes  # a text starts after an end, the last class
            train = ~np.repeat(np.array(row["held_out"], bool), sizes)
            table += np.bincount((before * (classes + 1) + kind)[train], minlength=len(table))
            table += np.bincount((before * (classes + 1) + classes)[train & (count == 1)], minlength=len(table))
        cell = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(table[cell])], ["cell", "n"])

    found: pd.DataFrame = resolved.drop("ids").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(classes * (classes + 1))
    table[found["cell"]] = found["n"]
    return table.reshape(classes, classes + 1)


def _fit(resolved: DataFrame, classes: int) -> ClassModel:
    table = _class_pairs(resolved, classes)
    pairs, once = table[:, :-1], table[:, -1]
    totals, after = pairs.sum(axis=0), pairs.sum(axis=1)
    share = (totals + 1e-3) / (totals.sum() + 1e-3 * classes)
    unknown = (once + 1) / (after + 2)  # as many new words as there were words seen once
    known = (pairs + share) / (after + 1)[:, None] * (1 - unknown)[:, None]
    distinct = resolved.agg(F.sum("distinct")).first()[0] or 0
    return ClassModel(np.log10(known), np.log10(unknown), np.maximum(totals, 1), int(totals.sum()), int(distinct))


def _exchange_words(packed: DataFrame) -> tuple[DataFrame, int]:
    """The blocks with the classes of all words, and the number of classes with the end of a text.

    Each round's table replaces the one before, whose files and shuffles are dropped to save disk.
    """
    spark = packed.sparkSession
    path = work_dir(spark, "blocks")
    packed.write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    frequent, clusters = _frequent_words(blocks)
    bigrams = _frequent_bigrams(blocks, frequent)
    cluster = exchange(bigrams, clusters)
    one = np.eye(clusters + 1)[cluster]
    table, order = one.T @ bigrams @ one, np.argsort(frequent)
    for turn in range(CORPUS_ROUNDS + 1):
        old, path = path, work_dir(spark, "resolved")
        _place_words(blocks, table, turn, frequent[order], cluster[order]).write.option("compression", "zstd").parquet(path)
        blocks = spark.read.parquet(path)
        folder = spark._jvm.org.apache.hadoop.fs.Path(old)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        spark._jvm.System.gc()  # Spark drops the files of shuffles that nothing refers to any more
        if turn < CORPUS_ROUNDS:
            table = _class_pairs(blocks, clusters + 1)[:, :-1]
    return blocks, clusters + 1


SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a class model learned from those that aren't ``held_out`` (null counts as held out).

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those in training texts),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies), ``score`` (that under the class
    model) and ``perplexity``. Words are runs without ASCII white space, A-Z lower-cased. A null or empty text is an end
    alone. Without training texts all words are unknown. Every row gets a result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).alias("text"))
    resolved, classes = _exchange_words(_blocks(rows))
    model = _fit(resolved, classes)

    def score(batches):
        for row in _rows(batches):
            sizes, count, kind, before = _tokens(row)
            before = before % classes
            first = np.cumsum(sizes) - sizes
            base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
            known = model.transition[before, kind] + np.log10(np.maximum(count, 1) / model.totals[kind])
            found = np.where(count > 0, known, model.unknown[before])
            yield pa.RecordBatch.from_arrays(
                [
                    row["ids"],
                    pa.array(row["held_out"], pa.bool_()),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                    pa.array(np.full(len(sizes), model.tokens)),
                    pa.array(np.add.reduceat(base, first)),
                    pa.array(np.add.reduceat(found, first)),
                ],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    scored = resolved.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, {SCORES}")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("id", key)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    return score_texts(read_table(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
