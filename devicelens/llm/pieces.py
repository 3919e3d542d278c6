"""SentencePiece encoding, exact decoding, and distinct sampled segmentations for subword regularisation.

Sampling draws without replacement from all ways to write a text in pieces of the vocabulary. Sums over the ways to
go on from each character give the chance of each next piece. A best-first search over perturbed (Gumbel) bounds of the
unexplored parts of this lattice gives the segmentations in the order of their perturbed log-probabilities, which is a
sample without replacement.
"""

from __future__ import annotations

import os
import random
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm.arrays import mix, text_slices
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package

MODEL_FILE = "piece_bpe_32k.model"
#: Stretches of text up to which each is worked on by itself, not one character or piece of all at a time.
FEW = 16
SAMPLES = 2
SEED = 17
#: The character that SentencePiece writes for a space.
MARK = "▁"
#: Sets the keys of random numbers apart.
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceLattice:
    """The vocabulary as a tree of characters, to find all pieces that start at a character."""

    surface: list[str]  # of each piece; one private character for bytes and the like
    keys: list[np.ndarray] = field(default_factory=list)  # at each depth the sorted (parent, character) pairs
    piece: list[np.ndarray] = field(default_factory=list)  # the piece that ends there, or -1
    weight: list[np.ndarray] = field(default_factory=list)
    crossing: bool = False  # whether pieces have a space inside; otherwise they end before the next one


@dataclass
class Stretches:
    """All ways through some stretches: each character has a row, and each row its next pieces, short ones first.

    Rows are ordered by the distance to the end of the stretch, then by stretch (long ones first), so that the row of a
    stretch's character is ``offset[distance] + rank``.
    """

    rank: np.ndarray  # of each stretch by length
    offset: np.ndarray
    first: np.ndarray  # of each row in the arrays below
    chance: np.ndarray
    gate: np.ndarray  # the chance, or infinity for the last piece of a row
    ids: np.ndarray
    length: np.ndarray


def load_model(path: str) -> bytes:
    """The model file's content; it travels with the job, so that only the driver reads the file."""
    with open(path, "rb") as f:
        return f.read()


def build_lattice(model: bytes) -> PieceLattice:
    """Weigh pieces by Zipf's law over their rank in the vocabulary."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    n = processor.vocab_size()
    plain = [i for i in range(n) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    rank = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-processor.get_score(i), i)))}
    total = np.log(sum(1 / (r + 10) for r in range(len(plain))))
    surface = [processor.id_to_piece(i) if i in rank else chr(0xF0000 + i) for i in range(n)]
    lattice = PieceLattice(surface)
    lattice.crossing = any(re.search(f"[^{MARK}]{MARK}", x) for x in surface)
    nodes, found = {"": 0}, {x: i for i, x in enumerate(surface)}
    for depth in range(1, max(map(len, surface)) + 1):
        starts = {x[:depth] for x in surface if len(x) >= depth}
        pairs = sorted((nodes[x[:-1]] << 21 | ord(x[-1]), x) for x in starts)
        nodes = {x: i for i, (_, x) in enumerate(pairs)}
        ids = [found.get(x, -1) for _, x in pairs]
        lattice.keys.append(np.array([key for key, _ in pairs], np.int64))
        lattice.piece.append(np.array(ids, np.int32))
        lattice.weight.append(np.array([-np.inf if i < 0 else -np.log(rank[i] + 10) - total if i in rank else 0.0 for i in ids]))
    return lattice


def _find_pieces(lattice: PieceLattice, text: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, less one: the characters where such a piece starts, its id and its weight."""
    found = []
    at, node = np.arange(len(text)), np.zeros(len(text), np.int64)
    for depth, keys in enumerate(lattice.keys):
        inside = left[at] > depth
        at, node = at[inside], node[inside]
        key = node << 21 | text[at + depth]
        node = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        there = keys[node] == key
        at, node = at[there], node[there]
        whole = lattice.piece[depth][node] >= 0
        found.append((at[whole], lattice.piece[depth][node[whole]], np.exp(lattice.weight[depth][node[whole]])))
    return found


def _weigh_one(offset: np.ndarray, first: np.ndarray, length: np.ndarray, ways: np.ndarray, total: np.ndarray, stretch: int, begin: int, end: int) -> None:
    """Turn the weights of one long stretch into chances, from the distance ``begin`` on to its first character."""
    width = int(length.max())
    near = max(begin - width, 0)
    sums = [0.0] * near + total[offset[near:begin] + stretch].tolist()
    for distance, row in enumerate((offset[begin : end + 1] + stretch).tolist(), begin):
        lo, hi = int(first[row]), int(first[row + 1])
        own = [w * sums[distance - n] for w, n in zip(ways[lo:hi].tolist(), length[lo:hi].tolist(), strict=True)]
        whole = sum(own)
        sums.append(whole)
        if whole:
            ways[lo:hi] = [w / whole for w in own]
            if not 1e-100 < whole < 1e100:
                sums[-width:] = [x / whole for x in sums[-width:]]
        else:
            ways[lo:hi] = 0.0


def weigh_stretches(lattice: PieceLattice, text: np.ndarray, size: np.ndarray) -> Stretches:
    """The chance of each next piece at each character, by the weight of all ways to the end of the stretch.

    ``text`` has the code points of all stretches, one after another, and ``size`` how many belong to each.
    """
    order = np.argsort(-size, kind="stable")
    rank = np.empty(len(size), np.int64)
    rank[order] = np.arange(len(size))
    left = np.repeat(np.cumsum(size), size) - np.arange(len(text))
    stretch, size = np.repeat(rank, size), size[order]
    longest = int(size.max(initial=0))
    reaching = len(size) - np.searchsorted(size[::-1], np.arange(longest + 1))  # stretches of at least each length
    offset = np.concatenate([[0, 0], np.cumsum(reaching[1:])])  # distance 0, the end, has no rows
    row = offset[left] + stretch
    found = _find_pieces(lattice, text, left)
    count = np.zeros(len(text) + 1, np.int64)
    for at, _, _ in found:
        count[row[at] + 1] += 1
    first = np.cumsum(count)
    free = first[:-1].copy()
    ids, length = np.empty(first[-1], np.int32), np.empty(first[-1], np.int8)
    ways, after = np.empty(first[-1]), np.empty(first[-1], np.int64)
    for depth, (at, piece, weight) in enumerate(found):
        own = row[at]
        place = free[own]
        free[own] += 1
        ids[place], length[place], ways[place] = piece, depth + 1, weight
        rest = left[at] - depth - 1
        after[place] = np.where(rest > 0, offset[rest] + stretch[at], len(text))
    # From the last characters to the first ones. Sums are scaled now and then, as only their proportions count.
    width = len(lattice.keys)
    total = np.zeros(len(text) + 1)
    total[-1] = 1.0
    for distance in range(1, longest + 1):
        lo, hi = offset[distance], offset[distance + 1]
        if hi - lo <= FEW and distance > width:
            for i in range(hi - lo):
                _weigh_one(offset, first, length, ways, total, i, distance, int(size[i]))
            break
        part = slice(first[lo], first[hi])
        n = first[lo + 1 : hi + 1] - first[lo:hi]
        ways[part] *= total[after[part]]
        some = n > 0
        if some.any():
            total[lo:hi][some] = np.add.reduceat(ways[part], (first[lo:hi] - first[lo])[some])
        whole = total[lo:hi]
        ways[part] /= np.repeat(np.where(whole > 0, whole, 1.0), n)
        if distance % width == 0:
            recent = [total[at : at + hi - lo] for at in offset[distance - width + 1 : distance + 1]]
            most = np.max(recent, axis=0)
            most[most == 0] = 1.0
            for own in recent:
                own /= most
    possible = ways > 0
    if not possible.all():
        first = np.concatenate([[0], np.cumsum(possible)])[first]
        ids, length, ways = ids[possible], length[possible], ways[possible]
    gate = ways.copy()
    gate[first[1:][first[1:] > first[:-1]] - 1] = np.inf
    return Stretches(rank, offset, first, ways, gate, ids, length)


def split_stretches(lattice: PieceLattice, ids: list[np.ndarray]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The stretches of all texts as code points, the end of each, and the number of characters before each text."""
    surfaces = ["".join(map(lattice.surface.__getitem__, own.tolist())) for own in ids]
    edges = np.concatenate([[0], np.cumsum([len(x) for x in surfaces])]).astype(np.int64)
    codes = "".join(surfaces).encode("utf-32-le")
    mark = np.frombuffer(codes, np.uint32) == ord(MARK)
    first = np.zeros(len(mark) + 1, bool)
    if not lattice.crossing:
        first[1:-1] = mark[1:] & ~mark[:-1]
    first[edges] = True
    bounds = np.flatnonzero(first)
    values = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(codes)])
    return values.dictionary_encode(), bounds[1:], edges


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on the 64-bit keys alone."""
    return (mix(keys) >> np.uint64(11)) * 2.0**-53 + 2.0**-54


def _bounds(mass: np.ndarray, most: np.ndarray | float, uniform: np.ndarray | float) -> np.ndarray:
    """Perturbed maxima of parts with log-probability ``mass`` inside parts whose maxima are ``most``."""
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        out = mass - np.log(np.exp(mass - most) - np.log(uniform))
    return np.where(mass == -np.inf, -np.inf, out)


def _choose(weights: Stretches, rows: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """The place of a next piece for each row, drawn by the chances."""
    place = weights.first[rows]
    open_, rest = np.arange(len(rows)), uniform
    while len(open_):
        rest = rest - weights.gate[place[open_]]
        later = rest > 0
        open_, rest = open_[later], rest[later]
        place[open_] += 1
    return place


def _walk(weights: Stretches, left: np.ndarray, stretch: np.ndarray, ends: np.ndarray, keys: np.ndarray, chosen: np.ndarray) -> None:
    """Cut stretches of many texts from ``left`` characters before their ends on; ``chosen`` gets the piece at each character."""
    while len(left) > FEW:  # one more piece of every stretch
        place = _choose(weights, weights.offset[left] + stretch, _uniform(keys - left.astype(np.uint64) * STEP))
        chosen[ends - left] = place
        left = left - weights.length[place]
        more = left > 0
        left, stretch, ends, keys = left[more], stretch[more], ends[more], keys[more]
    for n, own, end, key in zip(left.tolist(), stretch.tolist(), ends.tolist(), keys, strict=True):
        # Few stretches, maybe very long ones: draw a piece at every character, then follow them.
        ahead = np.arange(n, 0, -1)
        place = _choose(weights, weights.offset[ahead] + own, _uniform(key - ahead.astype(np.uint64) * STEP))
        lengths, at, path = weights.length[place].tolist(), 0, []
        while at < n:
            path.append(at)
            at += lengths[at]
        chosen[end - n + np.array(path)] = place[path]


class _Search:
    """The segmentations found for one text, and the perturbed bounds of the parts that are still unexplored."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.heads: list[dict] = []
        self.bound = -float(np.log(-np.log(self.uniform())))  # of the part to go on with, then of the best one left
        self.begun = np.zeros(0, np.int64)  # the pieces that the next segmentation begins with

    def uniform(self) -> float:
        return max(self.random.random(), 2.0**-54)

    def branch(self, weights: Stretches, k: int) -> bool:
        """Choose the beginning of the next segmentation; false if there are ``k`` or no more."""
        while True:
            self.bound, i = max((h["left"].max(initial=-np.inf), i) for i, h in enumerate(self.heads))
            if len(self.heads) == k or self.bound == -np.inf:
                return False
            head = self.heads[i]
            t = int(head["left"].argmax())
            at = head["from"] + t
            tried = head["tried"].setdefault(t, [int(head["pieces"][at])])
            row = int(np.searchsorted(weights.first, tried[0], side="right")) - 1
            lo = int(weights.first[row])
            p = weights.chance[lo : weights.first[row + 1]].copy()
            p[np.array(tried) - lo] = 0
            if not p.any():  # the rest is too unlikely to be told from nothing
                head["left"][t] = -np.inf
                continue
            new = min(int(np.searchsorted(np.cumsum(p), self.uniform() * p.sum(), side="right")), int(np.flatnonzero(p)[-1]))
            tried.append(lo + new)
            p[new] = 0
            rest = head["before"][at] + np.log(p.sum()) if p.any() else -np.inf
            head["left"][t] = _bounds(np.array([rest]), self.bound, self.uniform())[0]
            self.begun = np.append(head["pieces"][:at], lo + new)
            return True

    def result(self, weights: Stretches) -> list[tuple[np.ndarray, float, float]]:
        out = []
        for head in self.heads:
            log_p = float(head["before"][-1])
            above = log_p - self.bound  # the chance is 1 - exp(-exp(above)), which is exp(above) where that is tiny
            chance = above if above < -30 else float(np.log(-np.expm1(-np.exp(min(above, 50.0)))))
            out.append((weights.ids[head["pieces"]], log_p, chance))
        return out


def sample_texts(lattice: PieceLattice, ids: list[np.ndarray], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float, float]]]:
    """``k`` distinct segmentations (fewer, if there are no more) of each text that ``ids`` encode, most favoured first.

    Each has its log-probability and its inclusion score: the logarithm of the chance of being among ``k`` draws,
    given the first perturbed bound outside the sample. All texts are walked together, but each one's samples depend
    on its own seed alone.
    """
    parts, ends, starts = split_stretches(lattice, ids)
    _, bounds, codes = parts.dictionary.buffers()
    bounds = np.frombuffer(bounds, np.int64)[: len(parts.dictionary) + 1] // 4
    text = np.frombuffer(codes, np.uint32)[: bounds[-1]].astype(np.int64) if len(parts) else np.zeros(0, np.int64)
    weights = weigh_stretches(lattice, text, np.diff(bounds))
    stretch = weights.rank[parts.indices.to_numpy()]
    size = np.diff(ends, prepend=0)
    edges = np.searchsorted(ends, starts, side="right")  # stretches before each text
    searches = [_Search(seed) for seed in seeds]
    own_keys = np.array([seed & 0xFFFFFFFFFFFFFFFF for seed in seeds], np.uint64)
    active = list(range(len(ids)))
    for turn in range(k):
        pick_keys, bound_keys = (mix(own_keys + steps) - starts[:-1].astype(np.uint64) * STEP for steps in np.arange(2 * turn + 1, 2 * turn + 3, dtype=np.uint64) * STEP)
        chosen = np.full(int(starts[-1]), -1, np.int64)
        todo, left = [np.zeros(0, np.int64)], size.copy()
        for i in active:
            begin = int(starts[i]) + int(weights.length[searches[i].begun].sum(dtype=np.int64))
            at = int(edges[i] + np.searchsorted(ends[edges[i] : edges[i + 1]], begin, side="right"))
            if at < edges[i + 1]:
                left[at] = ends[at] - begin
                todo.append(np.arange(at, edges[i + 1]))
        at = np.concatenate(todo)
        text = np.searchsorted(edges, at, side="right") - 1
        _walk(weights, left[at], stretch[at], ends[at], pick_keys[text] + ends[at].astype(np.uint64) * STEP, chosen)
        places = np.flatnonzero(chosen >= 0)
        new = chosen[places]
        cut = np.searchsorted(places, starts)
        text = np.repeat(np.arange(len(ids)), np.diff(cut))
        with np.errstate(divide="ignore"):
            steps, mass = np.log(weights.chance[new]), np.log1p(-np.minimum(weights.chance[new], 1.0))
        for i in active:
            search, lo, hi = searches[i], cut[i], cut[i + 1]
            before = np.cumsum(np.concatenate([[0.0], np.log(weights.chance[search.begun]), steps[lo:hi]]))
            t = len(search.begun)
            mass[lo:hi] += before[t:-1]
            search.heads.append({"pieces": np.concatenate([search.begun, new[lo:hi]]), "before": before, "from": t, "tried": {}})
        most = np.array([search.bound for search in searches])
        bounds = _bounds(mass, most[text], _uniform(bound_keys[text] + places.astype(np.uint64) * STEP))
        for i in active:
            searches[i].heads[-1]["left"] = bounds[cut[i] : cut[i + 1]]
        active = [i for i in active if searches[i].branch(weights, k)]
        if not active:
            break
    return [search.result(weights) for search in searches]


def sample_segmentations(lattice: PieceLattice, ids: np.ndarray, k: int, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """``sample_texts`` of one text."""
    return sample_texts(lattice, [ids], k, [seed])[0]


def encode_texts(processor: sentencepiece.SentencePieceProcessor, texts: list[str]) -> list[list[int]]:
    """Piece ids of whole texts; a literal space mark is written in bytes, so that decoding returns it."""
    out = processor.encode(texts, num_threads=1)
    for i, text in enumerate(texts):
        if MARK in text:
            # A private character that the text lacks holds the place; both take three bytes.
            other = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
            old, new = ([processor.piece_to_id(f"<0x{b:02X}>") for b in c.encode()] for c in (other, MARK))
            ids = processor.encode(text.replace(MARK, other))
            for at in range(len(ids) - 2):
                if ids[at : at + 3] == old:
                    ids[at : at + 3] = new
            out[i] = ids
    return out


SAMPLE_TYPE = "array<struct<ids:array<int>,log_probability:double,log_inclusion:double>>"


def _lists(values: list, kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values).astype(np.int32) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, kind))


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", samples: int = SAMPLES, seed: int = SEED) -> DataFrame:
    """Encode every whole text: ``key``, ``ids``, ``round_trip`` (does decoding give the text) and ``samples``.

    The samples are drawn from a stream seeded by ``seed`` and the row's key, so a rerun gives the same ones, and
    repeated rows get equal ones. A null or empty text has no ids and one empty sample. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model, build_lattice(model)))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(F.lit(seed), F.col(key).cast("string")).alias("seed"))

    def encode(batches):
        proto, lattice = shared.value
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        for batch in batches:
            for part, _, _ in text_slices(batch):
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids = encode_texts(processor, texts)
                exact = [a == b for a, b in zip(processor.decode(ids), texts, strict=True)]
                ids = [np.array(x, np.int32) for x in ids]
                drawn = sample_texts(lattice, ids, samples, part.column("seed").to_pylist())
                flat = [s for own in drawn for s in own]
                found = pa.StructArray.from_arrays(
                    [_lists([s[0] for s in flat], pa.int32()), pa.array([s[1] for s in flat], pa.float64()), pa.array([s[2] for s in flat], pa.float64())],
                    ["ids", "log_probability", "log_inclusion"],
                )
                ends = pa.array(np.concatenate([[0], np.cumsum([len(own) for own in drawn])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), _lists(ids, pa.int32()), pa.array(exact), pa.ListArray.from_arrays(ends, found)],
                    ["id", "ids", "round_trip", "samples"],
                )

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, round_trip boolean, samples {SAMPLE_TYPE}"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", key)


def decode_pieces(encoded: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text of every list of piece ids, ``key`` and ``text``; null ids give a null text."""
    rows = encoded.select(F.col(key).alias("id"), F.col(ids).alias("ids"))
    ship_package(encoded.sparkSession)

    def decode(batches):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [None if x is None else processor.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", key)


def default_model() -> bytes:
    """The model file in the folder that the environment variable TOKENIZER_DIR names."""
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and draw its sampled segmentations."""
    return encode_pieces(read_table(spark, base_dir, "documents"), default_model())
